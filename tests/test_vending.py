import pytest

from quarry.plans import vending
from tests.oracle import assert_same

CASES = [
    (vending.vend_load, vending.VEND_LOAD_SQL),
    (vending.vend_slot_events, vending.VEND_SLOT_EVENTS_SQL),
    (vending.vend_slot_labels, vending.VEND_SLOT_LABELS_SQL),
    (vending.vend_choice_scores, vending.VEND_CHOICE_SCORES_SQL),
    (vending.station_flavor_scores, vending.STATION_FLAVOR_SCORES_SQL),
    (vending.flavor_leaderboard, vending.FLAVOR_LEADERBOARD_SQL),
    (vending.station_flavor_extremes, vending.STATION_FLAVOR_EXTREMES_SQL),
    (vending.country_flavor_counts, vending.COUNTRY_FLAVOR_COUNTS_SQL),
    (vending.vend_time_histogram, vending.VEND_TIME_HISTOGRAM_SQL),
    (vending.vend_time_check, vending.VEND_TIME_CHECK_SQL),
    (vending.vend_export_entry_num, vending.VEND_EXPORT_ENTRY_NUM_SQL),
    (vending.vend_stockouts, vending.VEND_STOCKOUTS_SQL),
    (vending.flavor_station_matrix, vending.FLAVOR_STATION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
