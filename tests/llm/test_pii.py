import random
import re

import pytest

from tidemark.llm.pii import boost, checked_spans, find_spans, luhn, redact, redact_pii, train_pii, with_pii

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]",
]


def _plainly(text):
    """The formats as written, one search each, then the checks."""
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = (True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else False,
                    13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15)[kind]
            if fits:
                yield kind, *m.span()


def test_scanner_equals_plain_searches():
    rng = random.Random(3)
    pieces = ["1", "0", "25", ".", "-", " ", "@", "a", "b.c", "+", "(", ")", "é", "4111111111111111", "x@y.z", "1.2.3.4"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(20)))
        assert checked_spans(text) == list(_plainly(text)), text


@pytest.mark.parametrize(("number", "valid"), [("4111111111111111", True), ("4111111111111112", False), ("0", True)])
def test_luhn(number, valid):
    assert luhn(number) == valid


def test_boosted_trees_learn_an_interaction():
    import numpy as np

    rows = np.random.default_rng(1).integers(0, 10, (2000, 3))
    truth = ((rows[:, 0] > 4) ^ (rows[:, 1] > 6)).astype(int)
    assert ((boost(rows, truth).chance(rows) > 0.5) == truth).mean() > 0.97


def test_a_mistyped_card_is_found_where_cards_are_usual(spark):
    rng = random.Random(2)  # made-up numbers, not issued to anyone
    rows = []
    for i in range(1200):
        body = "".join(str(rng.randrange(10)) for _ in range(15))
        rows.append((i, f"card {body}{next(d for d in '0123456789' if luhn(body + d))} end"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = train_pii(docs)
    wrong = spark.createDataFrame([(1, "card 4111111111111112 end")], docs.schema)
    found = with_pii(wrong, model).first()
    assert (found.n_card, found.spans) == (0, "card:5:21")
    assert redact_pii(wrong, model).first().text == "card <CARD> end"


@pytest.mark.parametrize(("text", "redacted"), [  # made-up texts with card numbers for testing
    ("paid 2024-01-05 4111 1111 1111 1111", "paid 2024-01-05 <CARD>"),
    ("4111 1111 1111 1111 5500 0000 0000 0004", "<CARD> <CARD>"),
    ("4111111111111111 5500000000000004 17", "<CARD> <CARD> 17"),
    ("call +1 555 010 0199 2024-01-05", "call <PHONE> 2024-01-05"),
    ("years 1998 1999 2000 2001 2002 2003 2004", "years 1998 1999 2000 2001 2002 2003 2004"),
])
def test_numbers_next_to_other_digits(text, redacted):
    assert redact(text, find_spans(text, None)[1]) == redacted


def test_overlaps_are_redacted_once():
    assert redact("call +1 555 0100 now", [(3, 5, 16), (2, 6, 16)]) == "call <PHONE> now"


def test_odd_rows(odd_docs, no_docs):
    assert train_pii(no_docs) is None
    rows = with_pii(odd_docs, None).collect()
    assert len(rows) == odd_docs.count() and all(r.spans == "" and r.n_email == 0 for r in rows)
    assert sorted(map(str, redact_pii(odd_docs, None).collect())) == sorted(map(str, odd_docs.collect()))
