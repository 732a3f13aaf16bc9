"""Named jobs: each reads the tables of a data folder and returns one result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet
tables ``fire_reports``, ``report_feed``, ``reporting_units``,
``cause_codes`` and ``weather_daily``.  The work itself lives in the modules the jobs call, which
take DataFrames and can run on any source.  Jobs that publish tables (the
typed and de-duplicated archive, parsed and quarantined feed lines, the
merged archive, side tables of the model jobs, predictions and the chosen
model) write them with ``plans.outputs.publish``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.plans import activity, clustering, feed, forecast, neighbors, recovery, redundancy, releases, reports, severity, training, weather
from emberlens.plans.outputs import output_path, publish
from emberlens.sources.archive import cause_codes, fire_reports, report_feed, reporting_units, table_path, weather_daily
from emberlens.streaming import archive_streams, feed_streams


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return fire_reports(spark, data_dir)


def cause_frequency(spark, data_dir):
    return reports.cause_frequency(_raw(spark, data_dir))


def typed_fire_table(spark, data_dir):
    return publish(reports.typed_fire_table(_raw(spark, data_dir)), "typed_fire_table")


def report_dedup(spark, data_dir):
    return publish(reports.report_dedup(_raw(spark, data_dir)), "fire_reports_dedup")


def dataset_profile(spark, data_dir):
    return reports.dataset_profile(_raw(spark, data_dir))


def yearly_trend(spark, data_dir):
    return reports.yearly_trend(_raw(spark, data_dir))


def region_ranking_state(spark, data_dir):
    return reports.region_ranking_state(_raw(spark, data_dir))


def region_ranking_county(spark, data_dir):
    return reports.region_ranking_county(_raw(spark, data_dir))


def seasonality_month(spark, data_dir):
    return reports.seasonality_month(_raw(spark, data_dir))


def seasonality_weekday(spark, data_dir):
    return reports.seasonality_weekday(_raw(spark, data_dir))


def seasonality_hour(spark, data_dir):
    return reports.seasonality_hour(_raw(spark, data_dir))


def seasonality_season(spark, data_dir):
    return reports.seasonality_season(_raw(spark, data_dir))


def fire_size_histogram(spark, data_dir):
    return reports.fire_size_histogram(_raw(spark, data_dir))


def heat_grid(spark, data_dir):
    return reports.heat_grid(_raw(spark, data_dir))


def acre_heat_grid(spark, data_dir):
    return reports.acre_heat_grid(_raw(spark, data_dir))


def select_by_correlation(spark, data_dir):
    return reports.select_by_correlation(_raw(spark, data_dir))


def size_feature_correlation(spark, data_dir):
    return reports.size_feature_correlation(_raw(spark, data_dir))


def cause_feature_correlation(spark, data_dir):
    return reports.cause_feature_correlation(_raw(spark, data_dir))


def cause_code_check(spark, data_dir):
    return reports.cause_code_check(_raw(spark, data_dir), cause_codes(spark, data_dir))


def coordinate_check(spark, data_dir):
    return reports.coordinate_check(_raw(spark, data_dir))


def unit_reference_check(spark, data_dir):
    return reports.unit_reference_check(_raw(spark, data_dir), reporting_units(spark, data_dir))


def geographic_area_ranking(spark, data_dir):
    return reports.geographic_area_ranking(_raw(spark, data_dir), reporting_units(spark, data_dir))


def reporting_unit_top(spark, data_dir):
    return reports.reporting_unit_top(_raw(spark, data_dir), reporting_units(spark, data_dir))


def area_unit_rollup(spark, data_dir):
    return reports.area_unit_rollup(_raw(spark, data_dir), reporting_units(spark, data_dir))


def state_trend(spark, data_dir):
    return reports.state_trend(_raw(spark, data_dir))


def cause_trend(spark, data_dir):
    return reports.cause_trend(_raw(spark, data_dir))


def cause_mix_by_state(spark, data_dir):
    return reports.cause_mix_by_state(_raw(spark, data_dir))


def cause_seasonality(spark, data_dir):
    return reports.cause_seasonality(_raw(spark, data_dir))


def size_class_by_state(spark, data_dir):
    return reports.size_class_by_state(_raw(spark, data_dir))


def acres_by_year(spark, data_dir):
    return reports.acres_by_year(_raw(spark, data_dir))


def largest_fires_per_state(spark, data_dir):
    return reports.largest_fires_per_state(_raw(spark, data_dir))


def containment_duration_stats(spark, data_dir):
    return reports.containment_duration_stats(_raw(spark, data_dir))


def new_year_span_audit(spark, data_dir):
    return reports.new_year_span_audit(_raw(spark, data_dir))


def duplicate_report_audit(spark, data_dir):
    return reports.duplicate_report_audit(_raw(spark, data_dir))


def owner_acres(spark, data_dir):
    return reports.owner_acres(_raw(spark, data_dir))


def size_quantiles_by_class(spark, data_dir):
    return reports.size_quantiles_by_class(_raw(spark, data_dir))


def duration_quantiles_by_cause(spark, data_dir):
    return reports.duration_quantiles_by_cause(_raw(spark, data_dir))


def distinct_fire_names_by_state(spark, data_dir):
    return reports.distinct_fire_names_by_state(_raw(spark, data_dir))


def complex_summary(spark, data_dir):
    return reports.complex_summary(_raw(spark, data_dir))


def size_training_set(spark, data_dir):
    built = training.size_training_set(_raw(spark, data_dir))
    publish(built.correlation, "size_feature_correlation")
    return built.rows


def cause_training_set(spark, data_dir):
    built = training.cause_training_set(_raw(spark, data_dir))
    publish(built.cause_frequency, "cause_frequency")
    publish(built.correlation, "cause_feature_correlation")
    return built.rows


def size_prediction(spark, data_dir):
    raw = _raw(spark, data_dir)
    publish(reports.size_feature_correlation(raw), "size_feature_correlation")
    return training.size_prediction(raw)


def cause_prediction(spark, data_dir):
    raw = _raw(spark, data_dir)
    publish(reports.cause_frequency(raw), "cause_frequency")
    publish(reports.cause_feature_correlation(raw), "cause_feature_correlation")
    return training.cause_prediction(raw)


def decision_tree(spark, data_dir):
    return training.decision_tree(_raw(spark, data_dir))


def size_class_prediction(spark, data_dir):
    return training.size_class_prediction(_raw(spark, data_dir))


def cause_prediction_with_date(spark, data_dir):
    return training.cause_prediction_with_date(_raw(spark, data_dir))


def undersampled_cause_prediction(spark, data_dir):
    return training.undersampled_cause_prediction(_raw(spark, data_dir))


def duration_prediction(spark, data_dir):
    return training.duration_prediction(_raw(spark, data_dir))


def model_selection(spark, data_dir):
    selection = training.model_selection(_raw(spark, data_dir))
    selection.best_model.write().overwrite().save(output_path(selection.table, "cause_model"))
    return selection.table


def keyed_split(spark, data_dir):
    return reports.keyed_split(_raw(spark, data_dir))


def class_undersample(spark, data_dir):
    return reports.class_undersample(_raw(spark, data_dir))


def cluster_input(spark, data_dir):
    return reports.cluster_input(_raw(spark, data_dir))


def geo_elbow(spark, data_dir):
    return clustering.geo_elbow(_raw(spark, data_dir))


def geo_clusters(spark, data_dir):
    result = clustering.geo_clusters(_raw(spark, data_dir))
    publish(result.centres, "geo_cluster_centres")
    return result.points


def hotspot_ranking(spark, data_dir):
    return clustering.hotspot_ranking(_raw(spark, data_dir))


def profile_elbow(spark, data_dir):
    return clustering.profile_elbow(_raw(spark, data_dir))


def profile_clusters(spark, data_dir):
    return clustering.profile_clusters(_raw(spark, data_dir))


def per_state_hotspots(spark, data_dir):
    return clustering.per_state_hotspots(_raw(spark, data_dir))


def knn_classify(spark, data_dir):
    return neighbors.knn_classify(_raw(spark, data_dir))


def approx_knn_classify(spark, data_dir):
    return neighbors.approx_knn_classify(_raw(spark, data_dir))


def feed_csv_ingest(spark, data_dir):
    lines = report_feed(spark, data_dir)
    publish(feed.feed_quarantine(lines), "feed_quarantine")
    return publish(feed.feed_csv_ingest(lines), "feed_rows")


def feed_quarantine(spark, data_dir):
    return feed.feed_quarantine(report_feed(spark, data_dir))


def feed_upsert(spark, data_dir):
    lines = report_feed(spark, data_dir)
    publish(feed.feed_quarantine(lines), "feed_quarantine")
    return publish(feed.feed_upsert(_raw(spark, data_dir), lines), "fire_reports_merged")


def feed_lateness(spark, data_dir):
    return feed.feed_lateness(report_feed(spark, data_dir))


def score_new_reports(spark, data_dir):
    raw = _raw(spark, data_dir)
    predictions = training.score_new_reports(raw, feed.new_fires(raw, report_feed(spark, data_dir)))
    return publish(predictions, "new_report_causes")


def stream_yearly_counts(spark, data_dir):
    return archive_streams.stream_yearly_counts(spark, table_path(data_dir, "fire_reports"))


def stream_heat_grid(spark, data_dir):
    return archive_streams.stream_heat_grid(spark, table_path(data_dir, "fire_reports"))


def feed_arrivals_daily(spark, data_dir):
    return feed_streams.stream_daily_arrivals(spark, table_path(data_dir, "report_feed"))


def stream_state_counts(spark, data_dir):
    return feed_streams.stream_state_counts(spark, table_path(data_dir, "report_feed"), _raw(spark, data_dir))


def feed_stream_upsert(spark, data_dir):
    return feed_streams.feed_stream_upsert(spark, _raw(spark, data_dir), table_path(data_dir, "report_feed"))


def cause_by_area(spark, data_dir):
    return reports.cause_by_area(_raw(spark, data_dir), reporting_units(spark, data_dir))


def recurring_cells(spark, data_dir):
    return reports.recurring_cells(_raw(spark, data_dir))


def size_class_trend(spark, data_dir):
    return reports.size_class_trend(_raw(spark, data_dir))


def cause_hour_profile(spark, data_dir):
    return reports.cause_hour_profile(_raw(spark, data_dir))


def redundant_reports(spark, data_dir):
    return redundancy.redundant_reports(_raw(spark, data_dir))


def fire_weather(spark, data_dir):
    return publish(weather.fire_weather(_raw(spark, data_dir), weather_daily(spark, data_dir)), "fire_weather")


def weather_prediction_gain(spark, data_dir):
    return weather.weather_prediction_gain(_raw(spark, data_dir), fire_weather(spark, data_dir))


def active_fires_daily(spark, data_dir):
    return activity.active_fires_daily(_raw(spark, data_dir))


def containment_time_of_day(spark, data_dir):
    return activity.containment_time_of_day(_raw(spark, data_dir))


def size_columns_by_position(spark, data_dir):
    return training.size_columns_by_position(_raw(spark, data_dir))


def feed_correction_audit(spark, data_dir):
    return feed.feed_correction_audit(_raw(spark, data_dir), report_feed(spark, data_dir))


def fire_risk_forecast(spark, data_dir):
    return forecast.fire_risk_forecast(_raw(spark, data_dir))


def archive_release(spark, data_dir):
    edition = releases.archive_release(_raw(spark, data_dir), report_feed(spark, data_dir))
    publish(edition.rejected, "release_rejected")
    return publish(edition.kept, "archive_release")


def fire_record_history(spark, data_dir):
    return publish(releases.fire_record_history(_raw(spark, data_dir), report_feed(spark, data_dir)), "fire_record_history")


def county_recovery(spark, data_dir):
    return publish(recovery.county_recovery(_raw(spark, data_dir)), "county_recovery")


def missing_cause_fill(spark, data_dir):
    return publish(recovery.missing_cause_fill(_raw(spark, data_dir), cause_codes(spark, data_dir)), "missing_cause_fill")


def dry_spell_fire_rate(spark, data_dir):
    return weather.dry_spell_fire_rate(fire_weather(spark, data_dir), weather_daily(spark, data_dir))


def severity_drivers(spark, data_dir):
    return severity.severity_drivers(_raw(spark, data_dir))


def stream_surge_warning(spark, data_dir):
    return feed_streams.stream_surge_warning(spark, table_path(data_dir, "report_feed"), _raw(spark, data_dir))
