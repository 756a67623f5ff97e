"""Current versions kept by a stream equal the one-shot reduction, in any order of arrival."""

import datetime as dt
import random

import pytest

from tests.helpers import raw_frame, rows_of
from tidemark.operators import staging as S
from tidemark.spec import ObjectSpec
from tidemark.streaming.latest import LatestState, run_file_stream

SPEC = ObjectSpec("thing", "raw_thing")
STAMPS = ["2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z", "2025-01-03T00:00:00Z", "junk", None]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_arrival_order_equals_one_reduction(spark, tmp_path, seed):
    rng = random.Random(seed)
    # Extraction times differ per row so no two versions tie completely.
    rows = [{"Id": rng.choice([None, " ", *(f"a{i:017d}" for i in range(12))]), "IsDeleted": rng.choice(["true", "false", None]),
             "Name": rng.choice("xy"), "SystemModstamp": rng.choice(STAMPS), "_etl_run_id": rng.randint(1, 3),
             "_etl_extracted_at_utc": dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i)} for i in range(60)]
    rng.shuffle(rows)
    schema = raw_frame(spark, rows[:1]).schema
    wanted = S.latest(raw_frame(spark, rows), SPEC)
    for part in (rows[:25], rows[25:30], rows[30:]):
        raw_frame(spark, part).coalesce(2).write.mode("append").parquet(f"{tmp_path}/inbox")
        state = LatestState(spark, f"{tmp_path}/state", SPEC, schema.names)  # starts anew, as after a stop
        run_file_stream(spark, f"{tmp_path}/inbox", schema, state, f"{tmp_path}/checkpoint")
        if len(part) == 5:
            state.compact()
    assert rows_of(state.read(), S.KEY, "Name", S.VERSIONS) == rows_of(wanted, S.KEY, "Name", S.VERSIONS)
    state.compact()
    assert rows_of(state.read(), S.KEY, "Name", S.VERSIONS) == rows_of(wanted, S.KEY, "Name", S.VERSIONS)
