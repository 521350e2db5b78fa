"""Every job whose result SQL can state exactly is compared, row for row,
with its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from starmill.plans import (clickstream, events, listeners, music, music_loads, olap, quality_reports, rental,
                            rental_history, text, trips, weblog)
from tests.conftest import data_root
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql

# (job, reference SQL, whether row order is part of the answer)
CASES = {
    "songs_dim": (music.run_songs_dim, music.SONGS_DIM_SQL, False),
    "songs_first_wins": (music.run_songs_first_wins, music.SONGS_FIRST_WINS_SQL, False),
    "artists_dim": (music.run_artists_dim, music.ARTISTS_DIM_SQL, False),
    "users_dim_distinct": (music.run_users_dim_distinct, music.USERS_DIM_DISTINCT_SQL, False),
    "users_latest_level": (music.run_users_latest_level, music.USERS_LATEST_LEVEL_SQL, False),
    "time_dim": (music.run_time_dim, music.TIME_DIM_SQL, False),
    "songplays_hashed": (music.run_songplays_hashed, music.SONGPLAYS_HASHED_SQL, False),
    "plays_by_hour": (clickstream.run_plays_by_hour, clickstream.PLAYS_BY_HOUR_SQL, True),
    "user_downgrade_phases": (clickstream.run_user_downgrade_phases,
                              clickstream.USER_DOWNGRADE_PHASES_SQL, False),
    "plays_between_home_visits": (clickstream.run_plays_between_home_visits,
                                  clickstream.PLAYS_BETWEEN_HOME_VISITS_SQL, False),
    "pages_unseen_by_guest": (clickstream.run_pages_unseen_by_guest,
                              clickstream.PAGES_UNSEEN_BY_GUEST_SQL, False),
    "distinct_female_users": (clickstream.run_distinct_female_users,
                              clickstream.DISTINCT_FEMALE_USERS_SQL, False),
    "most_played_artists": (clickstream.run_most_played_artists, clickstream.MOST_PLAYED_ARTISTS_SQL, True),
    "top_artist_with_ties": (clickstream.run_top_artist_with_ties, clickstream.TOP_ARTIST_WITH_TIES_SQL, False),
    "title_play_counts": (clickstream.run_title_play_counts, clickstream.TITLE_PLAY_COUNTS_SQL, False),
    "log_column_summary": (clickstream.run_log_column_summary, clickstream.LOG_COLUMN_SUMMARY_SQL, False),
    "play_sessions": (clickstream.run_play_sessions, clickstream.PLAY_SESSIONS_SQL, False),
    "station_daily_flows": (trips.run_station_daily_flows, trips.STATION_DAILY_FLOWS_SQL, False),

    "events_consolidated": (events.run_events_consolidated, events.EVENTS_CONSOLIDATED_SQL, False),
    "session_songs_table": (events.run_session_songs_table, events.SESSION_SONGS_TABLE_SQL, False),
    "user_songs_table": (events.run_user_songs_table, events.USER_SONGS_TABLE_SQL, False),
    "song_listeners_table": (events.run_song_listeners_table, events.SONG_LISTENERS_TABLE_SQL, False),
    "event_query_tables_load": (events.run_event_query_tables_load, events.EVENT_QUERY_TABLES_LOAD_SQL, False),
    "event_staging_load": (events.run_event_staging_load, events.EVENT_STAGING_LOAD_SQL, False),
    "upsert_star_load": (music_loads.run_upsert_star_load, music_loads.UPSERT_STAR_LOAD_SQL, False),
    "warehouse_star_load": (music_loads.run_warehouse_star_load, music_loads.WAREHOUSE_STAR_LOAD_SQL, False),
    "lake_star_load": (music_loads.run_lake_star_load, music_loads.LAKE_STAR_LOAD_SQL, False),
    "hourly_star_load": (music_loads.run_hourly_star_load, music_loads.HOURLY_STAR_LOAD_SQL, False),
    "date_dim": (rental.run_date_dim, rental.DATE_DIM_SQL, False),
    "customer_dim": (rental.run_customer_dim, rental.CUSTOMER_DIM_SQL, False),
    "movie_dim": (rental.run_movie_dim, rental.MOVIE_DIM_SQL, False),
    "store_dim": (rental.run_store_dim, rental.STORE_DIM_SQL, False),
    "sales_fact": (rental.run_sales_fact, rental.SALES_FACT_SQL, False),
    "rental_star_load": (rental.run_rental_star_load, rental.RENTAL_STAR_LOAD_SQL, False),
    "actor_info": (rental.run_actor_info, rental.ACTOR_INFO_SQL, False),
    "customer_list": (rental.run_customer_list, rental.CUSTOMER_LIST_SQL, False),
    "staff_list": (rental.run_staff_list, rental.STAFF_LIST_SQL, False),
    "film_list": (rental.run_film_list, rental.FILM_LIST_SQL, False),
    "film_list_cased": (rental.run_film_list_cased, rental.FILM_LIST_CASED_SQL, False),
    "sales_by_category": (rental.run_sales_by_category, rental.SALES_BY_CATEGORY_SQL, True),
    "sales_by_store": (rental.run_sales_by_store, rental.SALES_BY_STORE_SQL, True),
    "inventory_in_stock": (rental.run_inventory_in_stock, rental.INVENTORY_IN_STOCK_SQL, False),
    "inventory_holder": (rental.run_inventory_holder, rental.INVENTORY_HOLDER_SQL, False),
    "film_stock_counts": (rental.run_film_stock_counts, rental.FILM_STOCK_COUNTS_SQL, False),
    "late_fees": (rental.run_late_fees, rental.LATE_FEES_SQL, False),
    "customer_balance": (rental.run_customer_balance, rental.CUSTOMER_BALANCE_SQL, False),
    "rewards_report": (rental.run_rewards_report, rental.REWARDS_REPORT_SQL, False),
    "payments_by_month_partition": (rental.run_payments_by_month_partition, rental.PAYMENTS_BY_MONTH_PARTITION_SQL, False),
    "payment_span_totals": (rental.run_payment_span_totals, rental.PAYMENT_SPAN_TOTALS_SQL, False),
    "top_films_by_revenue": (rental.run_top_films_by_revenue, rental.TOP_FILMS_BY_REVENUE_SQL, True),
    "top_cities_by_revenue": (rental.run_top_cities_by_revenue, rental.TOP_CITIES_BY_REVENUE_SQL, True),
    "revenue_by_month_number": (rental.run_revenue_by_month_number, rental.REVENUE_BY_MONTH_NUMBER_SQL, True),
    "film_city_month_revenue": (rental.run_film_city_month_revenue, rental.FILM_CITY_MONTH_REVENUE_SQL, True),
    "top_districts": (rental.run_top_districts, rental.TOP_DISTRICTS_SQL, True),
    "revenue_base_cuboid": (olap.run_revenue_base_cuboid, olap.REVENUE_BASE_CUBOID_SQL, True),
    "revenue_slice": (olap.run_revenue_slice, olap.REVENUE_SLICE_SQL, True),
    "revenue_dice": (olap.run_revenue_dice, olap.REVENUE_DICE_SQL, True),
    "revenue_roll_up": (olap.run_revenue_roll_up, olap.REVENUE_ROLL_UP_SQL, True),
    "revenue_drill_down": (olap.run_revenue_drill_down, olap.REVENUE_DRILL_DOWN_SQL, True),
    "revenue_grouping_sets": (olap.run_revenue_grouping_sets, olap.REVENUE_GROUPING_SETS_SQL, False),
    "revenue_cube": (olap.run_revenue_cube, olap.REVENUE_CUBE_SQL, False),
    "revenue_cube_by_union": (olap.run_revenue_cube_by_union, olap.REVENUE_CUBE_BY_UNION_SQL, False),
    "station_traffic": (trips.run_station_traffic, trips.STATION_TRAFFIC_SQL, False),
    "rider_cohorts": (trips.run_rider_cohorts, trips.RIDER_COHORTS_SQL, False),
    "cohort_extremes": (trips.run_cohort_extremes, trips.COHORT_EXTREMES_SQL, False),
    "lifetime_rides": (trips.run_lifetime_rides, trips.LIFETIME_RIDES_SQL, False),
    "city_station_counts": (trips.run_city_station_counts, trips.CITY_STATION_COUNTS_SQL, False),
    "bike_duration_facts": (trips.run_bike_duration_facts, trips.BIKE_DURATION_FACTS_SQL, False),
    "trip_marts_load": (trips.run_trip_marts_load, trips.TRIP_MARTS_LOAD_SQL, False),
    "trips_monthly_backfill": (trips.run_trips_monthly_backfill, trips.TRIPS_MONTHLY_BACKFILL_SQL, False),
    "trips_with_cities": (trips.run_trips_with_cities, trips.TRIPS_WITH_CITIES_SQL, False),
    "access_log_parse": (weblog.run_access_log_parse, weblog.ACCESS_LOG_PARSE_SQL, False),
    "top_hosts": (weblog.run_top_hosts, weblog.TOP_HOSTS_SQL, True),
    "top_endpoints": (weblog.run_top_endpoints, weblog.TOP_ENDPOINTS_SQL, True),
    "largest_responses": (weblog.run_largest_responses, weblog.LARGEST_RESPONSES_SQL, True),
    "word_count": (text.run_word_count, text.WORD_COUNT_SQL, False),
    "film_search_terms": (text.run_film_search_terms, text.FILM_SEARCH_TERMS_SQL, False),
    "film_search_all_terms": (text.run_film_search_all_terms, text.FILM_SEARCH_ALL_TERMS_SQL, False),
    "songs_missing_from_catalog": (music.run_songs_missing_from_catalog, music.SONGS_MISSING_FROM_CATALOG_SQL, False),
    "user_history_dim": (listeners.run_user_history_dim, listeners.USER_HISTORY_DIM_SQL, False),
    "listener_retention": (listeners.run_listener_retention, listeners.LISTENER_RETENTION_SQL, False),
    "daily_active_users_exact": (listeners.run_daily_active_users_exact, listeners.DAILY_ACTIVE_USERS_EXACT_SQL, False),
    "cancellation_training_data": (listeners.run_cancellation_training_data, listeners.CANCELLATION_TRAINING_DATA_SQL, False),
    "session_lookups": (events.run_session_lookups, events.SESSION_LOOKUPS_SQL, True),
    "film_rental_gaps": (rental_history.run_film_rental_gaps, rental_history.FILM_RENTAL_GAPS_SQL, False),
    "films_rented_together": (rental_history.run_films_rented_together, rental_history.FILMS_RENTED_TOGETHER_SQL, False),
    "customer_statements": (rental_history.run_customer_statements, rental_history.CUSTOMER_STATEMENTS_SQL, False),
    "sales_reconciliation": (rental_history.run_sales_reconciliation, rental_history.SALES_RECONCILIATION_SQL, False),
    "peak_trips_underway": (trips.run_peak_trips_underway, trips.PEAK_TRIPS_UNDERWAY_SQL, False),
    "web_visits": (weblog.run_web_visits, weblog.WEB_VISITS_SQL, False),
    "table_row_counts": (quality_reports.run_table_row_counts, quality_reports.TABLE_ROW_COUNTS_SQL, False),
    "require_rows": (quality_reports.run_require_rows, quality_reports.REQUIRE_ROWS_SQL, False),
    "duplicate_keys": (quality_reports.run_duplicate_keys, quality_reports.DUPLICATE_KEYS_SQL, False),
    "null_violations": (quality_reports.run_null_violations, quality_reports.NULL_VIOLATIONS_SQL, False),
    "orphan_keys": (quality_reports.run_orphan_keys, quality_reports.ORPHAN_KEYS_SQL, False),
    "domain_violations": (quality_reports.run_domain_violations, quality_reports.DOMAIN_VIOLATIONS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    source = os.path.join(data_root(), folder)
    job, sql, ordered = CASES[name]
    got = rows_of_spark(job(spark, source))
    want = rows_of_sql(source, sql)
    assert_same_rows(got, want, ordered=ordered)
