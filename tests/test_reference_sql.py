"""Jobs compared with reference SQL over the same tables."""

import pytest

from conftest import sf_dir
from frames import assert_same, duck
from sluice.jobs import ledger_reports as L
from sluice.jobs import order_reports as R
from sluice.jobs import order_steps as S

CASES = [
    (S.check_non_null_orders, S.CHECK_NON_NULL_SQL),
    (S.check_unique_orders, S.CHECK_UNIQUE_SQL),
    (S.check_predicate_orders, S.CHECK_PREDICATE_SQL),
    (S.expr_conditional, S.EXPR_CONDITIONAL_SQL),
    (R.duplicate_key_report, R.DUPLICATE_KEY_REPORT_SQL),
    (R.exact_duplicate_rows, R.EXACT_DUPLICATE_ROWS_SQL),
    (R.hot_key_report, R.HOT_KEY_REPORT_SQL),
    (R.orphan_customer_refs, R.ORPHAN_CUSTOMER_REFS_SQL),
    (R.latest_per_key, R.LATEST_PER_KEY_SQL),
    (R.load_volume_by_day, R.LOAD_VOLUME_BY_DAY_SQL),
    (R.table_as_of_middle, R.TABLE_AS_OF_SQL),
    (L.load_ledger, L.LOAD_LEDGER_SQL),
    (L.changed_inputs, L.CHANGED_INPUTS_SQL),
    (L.run_attempt_stats, L.RUN_ATTEMPT_STATS_SQL),
    (L.ledger_success_tally, L.LEDGER_SUCCESS_TALLY_SQL),
    (L.stuck_runs, L.STUCK_RUNS_SQL),
    (L.content_copy_groups, L.CONTENT_COPY_GROUPS_SQL),
    (L.partition_file_plan, L.PARTITION_FILE_PLAN_SQL),
    (L.landing_reconciliation, L.LANDING_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same(job(spark, d), duck(d), sql)
