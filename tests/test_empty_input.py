"""Every report runs on an empty archive: grouped reports give no rows or zero-filled frames."""

import pytest

from emberlens.plans import reports
from emberlens.sources.archive import ARCHIVE_SCHEMA

REPORTS = [
    "cause_frequency", "typed_fire_table", "report_dedup", "dataset_profile", "yearly_trend",
    "region_ranking_state", "region_ranking_county", "seasonality_month", "seasonality_weekday",
    "seasonality_hour", "seasonality_season", "fire_size_histogram", "heat_grid", "acre_heat_grid",
    "select_by_correlation", "coordinate_check", "state_trend", "cause_trend", "cause_mix_by_state",
    "cause_seasonality", "size_class_by_state", "acres_by_year", "largest_fires_per_state",
    "containment_duration_stats", "new_year_span_audit", "duplicate_report_audit", "owner_acres",
    "size_quantiles_by_class", "duration_quantiles_by_cause", "distinct_fire_names_by_state",
    "complex_summary", "keyed_split", "cluster_input", "recurring_cells", "size_class_trend",
    "cause_hour_profile", "size_feature_correlation", "cause_feature_correlation",
]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], ARCHIVE_SCHEMA)


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_an_empty_archive(spark, empty, name):
    rows = getattr(reports, name)(empty).collect()
    if name == "seasonality_month":
        assert [r.fires for r in rows] == [0] * 12 and all(r.share is None for r in rows)
    elif name == "fire_size_histogram":
        assert [r.fires for r in rows] == [0] * 20
    elif name == "dataset_profile":
        assert len(rows) == 38 and all(r.rows == 0 for r in rows)
    elif name in ("seasonality_weekday", "seasonality_hour", "seasonality_season", "select_by_correlation",
                  "size_feature_correlation", "cause_feature_correlation"):
        assert rows
    else:
        assert rows == []
