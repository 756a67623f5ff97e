from tidemark.plans import rule_jobs


def test_sampled_run_is_exact_when_whole_and_close_when_sampled(spark, lake):
    full = {r.rule_id: (r.rows_checked, r.failed_count) for r in rule_jobs.rule_results(spark, lake).collect()}
    whole = {r.rule_id: (r.rows_checked, r.failed_count) for r in rule_jobs.sampled_rule_run(spark, lake).collect()}
    assert whole == full
    part = rule_jobs.sampled_rule_run(spark, lake, max_rows=1000).collect()
    for r in part:
        rows, failed = full[r.rule_id]
        if rows == 0:
            continue
        assert r.rows_checked == min(1000, rows)
        assert abs(r.failed_pct - 100.0 * failed / rows) <= 3.0
