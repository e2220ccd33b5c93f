"""Named jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from ecoledger.plans import (
    assessments,
    climate_load,
    forecasts,
    landed_files,
    latest,
    migration,
    nearest_weather,
    reports,
    runs,
    scrape,
    species_load,
    stats,
    store_views,
    trends,
    upkeep,
    weather_load,
)
from ecoledger.streaming import fetch_quota

# Jobs that change a store; they also take its folder, and start a new one without it.
STORE_JOBS = {
    "report_run": runs.report_run_job,
    "location_store_run": runs.location_store_run_job,
    "species_temperature_run": runs.species_temperature_run_job,
    "load_weather": weather_load.load_weather_job,
    "weather_refresh_run": weather_load.weather_refresh_run_job,
    "stream_weather_ingest": landed_files.stream_weather_ingest_job,
    "load_climate": climate_load.load_climate_job,
    "load_species_locations": species_load.load_species_locations_job,
    "correct_stored_weather": forecasts.correct_stored_weather_job,
    "conform_species_names": upkeep.conform_species_names_job,
    "store_integrity_check": upkeep.store_integrity_check_job,
    "migration_run": migration.migration_run_job,
}

JOBS = {
    **STORE_JOBS,
    # Reports and statistics.
    "location_stats": stats.location_stats_job,
    "default_missing_metrics": stats.default_missing_metrics_job,
    "label_location_series": stats.label_location_series_job,
    "threatened_species_by_city": stats.threatened_species_by_city_job,
    "weather_coverage": stats.weather_coverage_job,
    "latest_species_weather": latest.latest_species_weather_job,
    "sink_text_report": reports.sink_text_report_job,
    "latest_species_weather_report": reports.latest_species_weather_report_job,
    "species_by_region_status": assessments.species_by_region_status_job,
    "status_matrix": assessments.status_matrix_job,
    "order_regions_categories": assessments.order_regions_categories_job,
    # Forecasts, species and climate over time.
    "forecast_error_by_lead": forecasts.forecast_error_by_lead_job,
    "record_heat_days": forecasts.record_heat_days_job,
    "nearest_city_weather": nearest_weather.nearest_city_weather_job,
    "stream_fetch_quota": fetch_quota.stream_fetch_quota_job,
    "red_list_changes": trends.red_list_changes_job,
    "species_range_change": trends.species_range_change_job,
    "species_climate_exposure": trends.species_climate_exposure_job,
    "regional_warming_trend": trends.regional_warming_trend_job,
    # Loads.
    "load_audit_counts": weather_load.load_audit_counts_job,
    "drain_weather_loads": weather_load.drain_weather_loads_job,
    "pending_fetch_worklist": weather_load.pending_fetch_worklist_job,
    "climate_rejects": climate_load.climate_rejects_job,
    "anomaly_revisions": climate_load.anomaly_revisions_job,
    "skipped_assessments": species_load.skipped_assessments_job,
    "drain_offset_loads": species_load.drain_offset_loads_job,
    # Migration of the location store.
    "location_stats_normalised": migration.location_stats_normalised_job,
    "latest_species_weather_normalised": migration.latest_species_weather_normalised_job,
    # Scraped pages and snapshots.
    "extract_anomaly_html": scrape.extract_anomaly_html_job,
    "extract_species_html": scrape.extract_species_html_job,
    "union_region_series": scrape.union_region_series_job,
    "sink_json": scrape.sink_json_job,
    # Store inspection.
    "high_water_mark": store_views.high_water_mark_job,
    "ensure_tables": weather_load.ensure_tables_job,
}
