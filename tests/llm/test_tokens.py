import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm.packing import LENGTHS, cost, pack, pack_documents, pack_texts
from tidemark.llm.token_files import Segment, TokenEncoder, pack_segment, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_any_token_is_read_directly():
    rng = np.random.default_rng(2)
    ids = [rng.integers(0, 2 ** int(rng.integers(1, 32)), rng.integers(0, 900), dtype=np.uint32) for _ in range(12)]
    segment = Segment(pack_segment([*range(11), None], [i.astype("<u4").tobytes() for i in ids]))
    whole = np.concatenate(ids)
    assert segment.ids == [*range(11), None]
    assert all((segment.document(i) == own).all() for i, own in enumerate(ids))
    assert all(segment.read(i, i + 1)[0] == whole[i] for i in range(0, len(whole), 7))
    assert len(Segment(pack_segment([1], [b""])).document(0)) == 0


def test_files_hold_what_the_tokenizer_gives(spark, odd_docs, no_docs, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    write_token_files(odd_docs, f"{tmp_path}/odd", tokenizer, end_id=1)
    rows = sorted(read_token_files(spark, f"{tmp_path}/odd").collect(), key=lambda r: r.start)
    docs = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    at = 0
    for row, doc in zip(rows, docs, strict=True):
        ids = np.array([*plain.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.id, row.start, row.n_tokens, row.ids_crc32) == (doc.doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    write_token_files(no_docs, f"{tmp_path}/none", tokenizer, end_id=1)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_pieces_fit_and_sequences_are_full():
    sizes = np.random.default_rng(4).integers(1, 8193, 5000)
    sequence, offset, length = pack(sizes)
    order = np.lexsort([offset, sequence])
    new = np.diff(sequence[order], prepend=-1) > 0
    assert (offset[order][new] == 0).all()
    assert (offset[order][1:] == offset[order][:-1] + sizes[order][:-1])[~new[1:]].all()
    assert (offset + sizes <= length).all() and set(length) <= set(LENGTHS)
    assert sizes.sum() > 0.97 * length[order][new].sum()


def test_every_token_is_placed(spark):
    docs = spark.createDataFrame([(1, 20_000), (2, 5), (2, 5), (None, 700), (3, 0), (4, None)], "doc_id bigint, n_tokens bigint")
    rows = pack_documents(docs.repartition(1)).orderBy("doc_id", "piece").collect()
    assert [(r.first_token, r.n_tokens) for r in rows if r.doc_id == 1] == [(0, 8192), (8192, 8192), (16384, 3616)]
    assert sum(r.n_tokens for r in rows) == 20_710 and all(r.offset + r.n_tokens <= r.sequence_length for r in rows)
    assert pack_documents(docs.filter(F.lit(False))).count() == 0


def best_fit_by_hand(sizes, lengths):
    """Every piece, long ones first, looks at all open sequences; new ones open where a token costs least."""
    opened = []  # length, filled, when it was last filled
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    for place, i in enumerate(order):
        own = min((o for o in opened if o[0] - o[1] >= sizes[i]), key=lambda o: (o[0] - o[1], -o[2]), default=None)
        if own is None:
            def price(length):
                fitting = sum(sizes[j] for j in order[place + 1:] if sizes[j] <= length - sizes[i])
                return cost(length) / min(length, sizes[i] + fitting)

            own = [min((x for x in lengths if x >= sizes[i]), key=price), 0, 0]
            opened.append(own)
        own[1:] = own[1] + sizes[i], place
    return sorted((min(x for x in lengths if x >= filled), filled) for _, filled, _ in opened)


def test_packing_equals_best_fit_by_hand():
    rng = np.random.default_rng(8)
    for lengths in ([8, 16, 32], [512, 1024]):
        for _ in range(30):
            sizes = rng.integers(1, lengths[-1] + 1, rng.integers(1, 40))
            sequence, _, length = pack(sizes, lengths)
            found = sorted((int(length[sequence == s][0]), int(sizes[sequence == s].sum())) for s in set(sequence.tolist()))
            assert found == best_fit_by_hand(sizes.tolist(), lengths)


def test_encoder_equals_the_plain_tokenizer_on_odd_texts(tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    from tidemark.llm import token_files

    monkeypatch.setattr(token_files, "KNOWN_WORDS", 300)
    plain, rng = Tokenizer.from_str(tokenizer), random.Random(2)
    special = [t.content for t in plain.get_added_tokens_decoder().values()]
    parts = ["Word", "don't", ",", ".'s", "!?", "It's.", "'re;", "\u00c9lan", "a\u0301", "\u0130stanbul", "1234", "x,y;z", "\u00a0", "\u2003", "\x0b", "\n\n", "\u4e2d\u6587", "\U0001f600", "\x00", *special]
    texts = [None, ""] + ["".join(rng.choice(parts) + rng.choice(["", " ", "\t"]) for _ in range(rng.randrange(40))) for _ in range(1500)]
    ids = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert list(TokenEncoder(tokenizer).encode(pa.array(texts), 1)) == [np.array([*i, 1], "<u4").tobytes() for i in ids]
    assert TokenEncoder(tokenizer, counting=True).count(pa.array(texts)).tolist() == [len(i) + 1 for i in ids]


def test_texts_are_counted_and_packed_in_one_step(spark, odd_docs, no_docs, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    rows = pack_texts(odd_docs, tokenizer).groupBy("doc_id").sum("n_tokens").collect()
    wanted = {}
    for d in odd_docs.collect():
        wanted[d.doc_id] = wanted.get(d.doc_id, 0) + len(plain.encode(d.text or "", add_special_tokens=False).ids) + 1
    assert {r.doc_id: r["sum(n_tokens)"] for r in rows} == wanted
    assert pack_texts(no_docs, tokenizer).count() == 0
