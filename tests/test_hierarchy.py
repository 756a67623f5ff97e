from tests.helpers import raw_frame
from tidemark.plans import report_jobs


def test_roots_depths_cycles_and_totals(spark, tmp_path):
    ids = {n: f"70100000000000{n}AAA" for n in "ABCDEFG"}
    parents = {"A": None, "B": "A", "C": "B", "D": "D", "E": "F", "F": "E", "G": "E"}
    rows = [{"Id": ids[n], "ParentId": ids[p] if p else None, "NumberOfOpportunities": str(i + 1),
             "HierarchyNumberOfOpportunities": "6" if n == "A" else None, "SystemModstamp": "2025-01-01"}
            for i, (n, p) in enumerate(parents.items())]
    raw_frame(spark, rows, ["ParentId", "NumberOfOpportunities", "HierarchyNumberOfOpportunities"]) \
        .write.parquet(str(tmp_path / "raw_campaign.parquet"))
    out = {r.record_id: r for r in report_jobs.campaign_hierarchy(spark, str(tmp_path)).collect()}
    got = {n: (out[i].root_id, out[i].depth, out[i].in_cycle, out[i].descendants, out[i].hierarchy_sum)
           for n, i in ids.items()}
    assert got == {
        "A": (ids["A"], 0, False, 2, 6), "B": (ids["A"], 1, False, 1, 5), "C": (ids["A"], 2, False, 0, 3),
        "D": (None, None, True, 0, 4),
        "E": (None, None, True, 2, 18), "F": (None, None, True, 2, 18), "G": (None, None, False, 0, 7),
    }
    assert out[ids["A"]].matches is True and out[ids["B"]].matches is None


def _hierarchy(spark, folder, parents):
    rows = [{"Id": f"701{i:012d}AAA", "ParentId": None if p is None else f"701{p:012d}AAA", "NumberOfOpportunities": "1",
             "SystemModstamp": "2025-01-01"} for i, p in parents.items()]
    raw_frame(spark, rows, ["ParentId", "NumberOfOpportunities", "HierarchyNumberOfOpportunities"]) \
        .write.parquet(f"{folder}/raw_campaign.parquet")
    return {int(r.record_id[3:15]): r for r in report_jobs.campaign_hierarchy(spark, str(folder)).collect()}


def test_long_chain_and_wide_root(spark, tmp_path):
    chain = {i: i - 1 if i else None for i in range(37)}
    wide = {i: 100 for i in range(101, 160)} | {100: None}
    out = _hierarchy(spark, tmp_path, chain | wide)
    assert all((out[i].depth, out[i].descendants, out[i].hierarchy_sum) == (i, 36 - i, 37 - i) for i in chain)
    assert {out[i].root_id for i in chain} == {out[0].record_id}
    assert out[100].descendants == 59 and out[130].depth == 1


def test_long_ring_with_tails(spark, tmp_path):
    ring = {i: (i + 1) % 11 for i in range(11)}
    tails = {20: 3, 21: 20, 22: 21, 23: 22, 24: 23, 30: 7}
    out = _hierarchy(spark, tmp_path, ring | tails)
    assert {i for i, r in out.items() if r.in_cycle} == set(ring)
    assert all((out[i].root_id, out[i].depth, out[i].descendants) == (None, None, 16) for i in ring)
    assert [(out[i].root_id, out[i].depth, out[i].descendants) for i in (20, 24, 30)] == [(None, None, 4), (None, None, 0), (None, None, 0)]
