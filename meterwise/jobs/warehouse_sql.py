"""Reference SQL (DuckDB dialect) for warehouse queries, over the delivered tables as views.

Each constant states in plain SQL what the matching query in
``meterwise.jobs.warehouse`` returns; the test suite runs both and compares
them.  They share the silver definition below.
"""

def _avg_half_up(col: str) -> str:
    """Mean of a two-decimal column rounded half up to 2 decimals, in exact integer arithmetic."""
    cents = f"CAST(round({col} * 100) AS BIGINT)"
    total, n = f"sum({cents})", f"count({col})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL WHEN {total} >= 0 THEN (2 * {total} + {n}) // (2 * {n}) "
        f"ELSE -((-2 * {total} + {n}) // (2 * {n})) END) / 100.0"
    )


SILVER_CTES = r"""
WITH conformed AS (
    SELECT VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PASSENGER_COUNT, TRIP_DISTANCE,
           COALESCE(PICKUP_LOCATION_ID, PU_LOCATION_ID) AS PICKUP_LOCATION_ID,
           COALESCE(DROPOFF_LOCATION_ID, DO_LOCATION_ID) AS DROPOFF_LOCATION_ID,
           RATE_CODE_ID, PAYMENT_TYPE, FARE_AMOUNT, COALESCE(SURCHARGE, EXTRA) AS EXTRA,
           TIP_AMOUNT, TOLLS_AMOUNT, TOTAL_AMOUNT, _batch_id, _loaded_at, _source_file
    FROM trip_records
), typed AS (
    SELECT VENDOR_ID,
           CASE WHEN regexp_full_match(PICKUP_DATETIME,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(PICKUP_DATETIME, 'T', ' ') AS TIMESTAMP) END AS PICKUP_DATETIME,
           CASE WHEN regexp_full_match(DROPOFF_DATETIME,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN TRY_CAST(replace(DROPOFF_DATETIME, 'T', ' ') AS TIMESTAMP) END AS DROPOFF_DATETIME,
           CASE WHEN regexp_full_match(trim(PASSENGER_COUNT, ' '), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(regexp_extract(trim(PASSENGER_COUNT, ' '), '^(-?[0-9]+)', 1) AS INTEGER)
           END AS PASSENGER_COUNT,
           TRIP_DISTANCE, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID, RATE_CODE_ID, PAYMENT_TYPE,
           FARE_AMOUNT, EXTRA, TIP_AMOUNT, TOLLS_AMOUNT, TOTAL_AMOUNT, _batch_id, _loaded_at, _source_file
    FROM conformed
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID
        ORDER BY _loaded_at, VENDOR_ID NULLS FIRST, PICKUP_DATETIME NULLS FIRST, DROPOFF_DATETIME NULLS FIRST,
                 PASSENGER_COUNT NULLS FIRST, TRIP_DISTANCE NULLS FIRST, PICKUP_LOCATION_ID NULLS FIRST,
                 DROPOFF_LOCATION_ID NULLS FIRST, RATE_CODE_ID NULLS FIRST, PAYMENT_TYPE NULLS FIRST,
                 FARE_AMOUNT NULLS FIRST, EXTRA NULLS FIRST, TIP_AMOUNT NULLS FIRST, TOLLS_AMOUNT NULLS FIRST,
                 TOTAL_AMOUNT NULLS FIRST, _batch_id NULLS FIRST, _source_file NULLS FIRST) AS rn
    FROM typed
), silver AS (
    SELECT * EXCLUDE (rn),
           CAST(PICKUP_DATETIME AS DATE) AS TRIP_DATE,
           CAST(hour(PICKUP_DATETIME) AS INTEGER) AS PICKUP_HOUR,
           round((floor(epoch(DROPOFF_DATETIME)) - floor(epoch(PICKUP_DATETIME))) / 60.0, 2) AS TRIP_DURATION_MIN,
           CASE WHEN hour(PICKUP_DATETIME) BETWEEN 5 AND 8 THEN 'EARLY_MORNING'
                WHEN hour(PICKUP_DATETIME) BETWEEN 9 AND 11 THEN 'MORNING'
                WHEN hour(PICKUP_DATETIME) BETWEEN 12 AND 14 THEN 'AFTERNOON'
                WHEN hour(PICKUP_DATETIME) BETWEEN 15 AND 17 THEN 'EVENING'
                WHEN hour(PICKUP_DATETIME) BETWEEN 18 AND 20 THEN 'NIGHT'
                ELSE 'LATE_NIGHT' END AS TIME_BLOCK,
           CASE WHEN FARE_AMOUNT <= 0 THEN 'ZERO_OR_NEGATIVE' WHEN FARE_AMOUNT <= 10 THEN 'LOW'
                WHEN FARE_AMOUNT <= 30 THEN 'MEDIUM' WHEN FARE_AMOUNT <= 60 THEN 'HIGH'
                ELSE 'PREMIUM' END AS FARE_CATEGORY
    FROM ranked WHERE rn = 1
), flagged AS (
    SELECT *,
           COALESCE(FARE_AMOUNT = 0 AND TOTAL_AMOUNT > 0, false) AS no_zero_fares,
           COALESCE(TRIP_DISTANCE > 200 OR isnan(TRIP_DISTANCE), false) AS no_impossible_distance,
           COALESCE(PASSENGER_COUNT = 0, false) AS no_zero_passengers,
           COALESCE(TRIP_DATE > DATE '2019-12-31', false) AS no_future_dates,
           COALESCE(FARE_AMOUNT < 0, false) AS no_negative_fares
    FROM silver
), good AS (
    SELECT * FROM flagged
    WHERE NOT (no_zero_fares OR no_impossible_distance OR no_zero_passengers OR no_future_dates
               OR no_negative_fares)
), zones AS (
    SELECT LOCATION_ID, ZONE, BOROUGH FROM (
        SELECT LOCATION_ID, trim(ZONE_NAME, ' ') AS ZONE, trim(BOROUGH, ' ') AS BOROUGH,
               row_number() OVER (PARTITION BY LOCATION_ID
                                  ORDER BY trim(ZONE_NAME, ' ') NULLS FIRST, trim(BOROUGH, ' ') NULLS FIRST) AS rn
        FROM taxi_zones WHERE LOCATION_ID IS NOT NULL) WHERE rn = 1
), dim_zone AS (
    SELECT CAST(row_number() OVER (ORDER BY LOCATION_ID) AS INTEGER) AS ZONE_SK, LOCATION_ID, BOROUGH, ZONE
    FROM zones
), rates AS (
    SELECT CAST(row_number() OVER (ORDER BY RATE_CODE_ID) AS INTEGER) AS RATE_CODE_SK, RATE_CODE_ID, RATE_CODE_NAME
    FROM (SELECT RATE_CODE_ID, trim(RATE_CODE_NAME, ' ') AS RATE_CODE_NAME,
                 row_number() OVER (PARTITION BY RATE_CODE_ID ORDER BY trim(RATE_CODE_NAME, ' ') NULLS FIRST) AS rn
          FROM rate_codes WHERE RATE_CODE_ID IS NOT NULL) WHERE rn = 1
), payments AS (
    SELECT CAST(row_number() OVER (ORDER BY PAYMENT_TYPE_ID) AS INTEGER) AS PAYMENT_TYPE_SK, PAYMENT_TYPE_ID,
           PAYMENT_TYPE_NAME
    FROM (SELECT PAYMENT_TYPE_ID, trim(PAYMENT_TYPE_NAME, ' ') AS PAYMENT_TYPE_NAME,
                 row_number() OVER (PARTITION BY PAYMENT_TYPE_ID
                                    ORDER BY trim(PAYMENT_TYPE_NAME, ' ') NULLS FIRST) AS rn
          FROM payment_types WHERE PAYMENT_TYPE_ID IS NOT NULL) WHERE rn = 1
), vendors AS (
    SELECT VENDOR_ID, VENDOR_NAME, VENDOR_CODE
    FROM (SELECT VENDOR_ID, trim(VENDOR_NAME, ' ') AS VENDOR_NAME, trim(VENDOR_CODE, ' ') AS VENDOR_CODE,
                 row_number() OVER (PARTITION BY VENDOR_ID
                                    ORDER BY trim(VENDOR_NAME, ' ') NULLS FIRST, trim(VENDOR_CODE, ' ') NULLS FIRST) AS rn
          FROM taxi_vendors WHERE VENDOR_ID IS NOT NULL) WHERE rn = 1
), changes AS (
    SELECT VENDOR_ID, OLD_NAME, NEW_NAME, CHANGE_DATE, CHANGE_REASON
    FROM (SELECT VENDOR_ID, trim(OLD_NAME, ' ') AS OLD_NAME, trim(NEW_NAME, ' ') AS NEW_NAME,
                 CASE WHEN regexp_full_match(CHANGE_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN TRY_CAST(CHANGE_DATE AS DATE) END AS CHANGE_DATE,
                 trim(CHANGE_REASON, ' ') AS CHANGE_REASON
          FROM vendor_name_changes WHERE VENDOR_ID IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY VENDOR_ID, CHANGE_DATE
                               ORDER BY OLD_NAME NULLS FIRST, NEW_NAME NULLS FIRST, CHANGE_REASON NULLS FIRST) = 1
), usable AS (
    SELECT *, row_number() OVER (PARTITION BY VENDOR_ID ORDER BY CHANGE_DATE) AS k,
           lead(CHANGE_DATE) OVER (PARTITION BY VENDOR_ID ORDER BY CHANGE_DATE) AS nxt
    FROM changes WHERE CHANGE_DATE IS NOT NULL AND VENDOR_ID IN (SELECT VENDOR_ID FROM vendors)
), versions AS (
    SELECT VENDOR_ID, OLD_NAME AS VENDOR_NAME, DATE '1900-01-01' AS EFFECTIVE_DATE,
           CAST(CHANGE_DATE - INTERVAL 1 DAY AS DATE) AS END_DATE FROM usable WHERE k = 1
    UNION ALL
    SELECT VENDOR_ID, NEW_NAME, CHANGE_DATE, COALESCE(CAST(nxt - INTERVAL 1 DAY AS DATE), DATE '9999-12-31')
    FROM usable
    UNION ALL
    SELECT VENDOR_ID, VENDOR_NAME, DATE '1900-01-01', DATE '9999-12-31'
    FROM vendors WHERE VENDOR_ID NOT IN (SELECT VENDOR_ID FROM usable)
), dim_vendor AS (
    SELECT VENDOR_ID, VENDOR_NAME, EFFECTIVE_DATE, END_DATE,
           CASE WHEN lead(EFFECTIVE_DATE) OVER w IS NULL THEN 1 ELSE 0 END AS IS_CURRENT,
           CAST(row_number() OVER w AS INTEGER) AS VERSION_NO,
           CAST(row_number() OVER (ORDER BY VENDOR_ID, EFFECTIVE_DATE) AS INTEGER) AS VENDOR_SK
    FROM versions
    WINDOW w AS (PARTITION BY VENDOR_ID ORDER BY EFFECTIVE_DATE)
), all_fact AS (
    SELECT s.*, CAST(strftime(s.TRIP_DATE, '%Y%m%d') AS INTEGER) AS DATE_KEY, v.VENDOR_SK, z.ZONE_SK AS PICKUP_ZONE_SK
    FROM flagged s
    LEFT JOIN dim_vendor v ON s.VENDOR_ID = v.VENDOR_ID AND s.TRIP_DATE BETWEEN v.EFFECTIVE_DATE AND v.END_DATE
    LEFT JOIN dim_zone z ON s.PICKUP_LOCATION_ID = z.LOCATION_ID
), published AS (
    SELECT g.*, v.VENDOR_SK, v.VENDOR_NAME AS VERSION_NAME, v.VERSION_NO, v.VENDOR_ID AS VERSION_VENDOR_ID,
           z.ZONE_SK AS PICKUP_ZONE_SK
    FROM good g
    LEFT JOIN dim_vendor v ON g.VENDOR_ID = v.VENDOR_ID AND g.TRIP_DATE BETWEEN v.EFFECTIVE_DATE AND v.END_DATE
    LEFT JOIN dim_zone z ON g.PICKUP_LOCATION_ID = z.LOCATION_ID
)
"""

SILVER_TRIPS_SQL = SILVER_CTES + """
SELECT VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PASSENGER_COUNT, TRIP_DISTANCE, PICKUP_LOCATION_ID,
       DROPOFF_LOCATION_ID, RATE_CODE_ID, PAYMENT_TYPE, FARE_AMOUNT, EXTRA, TIP_AMOUNT, TOLLS_AMOUNT, TOTAL_AMOUNT,
       _batch_id, _loaded_at, _source_file, TRIP_DATE, PICKUP_HOUR, TRIP_DURATION_MIN, TIME_BLOCK, FARE_CATEGORY
FROM silver
"""

TRIPS_BY_BOROUGH_SQL = SILVER_CTES + """
SELECT z.BOROUGH, count(*)::BIGINT AS TRIP_COUNT
FROM good g JOIN zones z ON g.PICKUP_LOCATION_ID = z.LOCATION_ID
GROUP BY z.BOROUGH
ORDER BY TRIP_COUNT DESC, z.BOROUGH ASC NULLS LAST
"""

DASHBOARD_KPIS_SQL = SILVER_CTES + f"""
SELECT count(*)::BIGINT AS TOTAL_TRIPS,
       sum(PASSENGER_COUNT)::BIGINT AS TOTAL_PASSENGERS,
       {_avg_half_up("FARE_AMOUNT")} AS AVG_FARE,
       {_avg_half_up("TRIP_DISTANCE")} AS AVG_DISTANCE,
       {_avg_half_up("TIP_AMOUNT")} AS AVG_TIP,
       round(sum(TOTAL_AMOUNT::DECIMAL(18, 2)), 0)::DOUBLE AS TOTAL_REVENUE
FROM good
"""

FACT_DAILY_ZONE_SUMMARY_SQL = SILVER_CTES + """
SELECT TRIP_DATE, PICKUP_LOCATION_ID, count(*)::BIGINT AS TOTAL_TRIPS,
       sum(TOTAL_AMOUNT::DECIMAL(18, 2))::DOUBLE AS TOTAL_REVENUE
FROM silver
GROUP BY TRIP_DATE, PICKUP_LOCATION_ID
"""

QUARANTINE_RULE_BREAKDOWN_SQL = SILVER_CTES + """
SELECT _batch_id, rule_name, violations FROM (
    SELECT _batch_id, 'no_zero_fares' AS rule_name, count_if(no_zero_fares)::BIGINT AS violations
    FROM flagged GROUP BY _batch_id
    UNION ALL SELECT _batch_id, 'no_impossible_distance', count_if(no_impossible_distance)::BIGINT
    FROM flagged GROUP BY _batch_id
    UNION ALL SELECT _batch_id, 'no_zero_passengers', count_if(no_zero_passengers)::BIGINT
    FROM flagged GROUP BY _batch_id
    UNION ALL SELECT _batch_id, 'no_future_dates', count_if(no_future_dates)::BIGINT
    FROM flagged GROUP BY _batch_id
    UNION ALL SELECT _batch_id, 'no_negative_fares', count_if(no_negative_fares)::BIGINT
    FROM flagged GROUP BY _batch_id
) WHERE violations > 0
"""

DIM_DATE_SQL = SILVER_CTES + """
SELECT DISTINCT TRIP_DATE AS DATE_ACTUAL, CAST(strftime(TRIP_DATE, '%Y%m%d') AS INTEGER) AS DATE_KEY,
       CAST(year(TRIP_DATE) AS INTEGER) AS YEAR, CAST(month(TRIP_DATE) AS INTEGER) AS MONTH,
       CAST(day(TRIP_DATE) AS INTEGER) AS DAY
FROM silver
"""

DIM_DATE_CALENDAR_SQL = SILVER_CTES + """
SELECT DISTINCT TRIP_DATE AS DATE_ACTUAL, CAST(strftime(TRIP_DATE, '%Y%m%d') AS INTEGER) AS DATE_KEY,
       CAST(year(TRIP_DATE) AS INTEGER) AS YEAR, CAST(month(TRIP_DATE) AS INTEGER) AS MONTH,
       CAST(day(TRIP_DATE) AS INTEGER) AS DAY, dayname(TRIP_DATE) AS DAY_NAME,
       CAST(week(TRIP_DATE) AS INTEGER) AS WEEK_OF_YEAR
FROM silver
"""

DIM_VENDOR_SCD2_SQL = SILVER_CTES + "SELECT * FROM dim_vendor"

DIM_TAXI_ZONE_SQL = SILVER_CTES + "SELECT * FROM dim_zone"

DIM_RATE_CODE_SQL = SILVER_CTES + "SELECT * FROM rates"

DIM_PAYMENT_TYPE_SQL = SILVER_CTES + "SELECT * FROM payments"

DIM_TIME_BLOCK_SQL = SILVER_CTES + """
SELECT TIME_BLOCK, CAST(row_number() OVER (ORDER BY TIME_BLOCK) AS INTEGER) AS TIME_BLOCK_SK
FROM (SELECT DISTINCT TIME_BLOCK FROM silver WHERE TIME_BLOCK IS NOT NULL)
"""

SILVER_VENDORS_SQL = SILVER_CTES + "SELECT * FROM vendors"

SILVER_VENDOR_CHANGES_SQL = SILVER_CTES + "SELECT * FROM changes"

VENDOR_HISTORY_REPORT_SQL = SILVER_CTES + """
SELECT VENDOR_ID, VENDOR_NAME, EFFECTIVE_DATE, END_DATE,
       CASE WHEN IS_CURRENT = 1 THEN 'Active' ELSE 'Historical' END AS STATUS
FROM dim_vendor ORDER BY VENDOR_ID, EFFECTIVE_DATE
"""

POINT_IN_TIME_VENDOR_LOOKUP_SQL = SILVER_CTES + """
SELECT s.VENDOR_ID, s.PICKUP_DATETIME, s.DROPOFF_DATETIME, s.PICKUP_LOCATION_ID, s.DROPOFF_LOCATION_ID,
       s.TRIP_DATE, v.VENDOR_NAME AS VENDOR_NAME_AT_TRIP, v.VERSION_NO
FROM silver s
LEFT JOIN dim_vendor v ON s.VENDOR_ID = v.VENDOR_ID AND s.TRIP_DATE BETWEEN v.EFFECTIVE_DATE AND v.END_DATE
"""

DQ_CHECKS_SQL = SILVER_CTES + """
SELECT test_name, result_value, CASE WHEN result_value = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
    SELECT 'fact_trips_no_null_date_key' AS test_name, count_if(DATE_KEY IS NULL)::BIGINT AS result_value FROM all_fact
    UNION ALL SELECT 'fact_trips_no_null_vendor_sk', count_if(VENDOR_SK IS NULL)::BIGINT FROM all_fact
    UNION ALL SELECT 'fact_trips_row_count_matches_silver',
                     abs((SELECT count(*) FROM all_fact) - (SELECT count(*) FROM silver))::BIGINT
    UNION ALL SELECT 'fact_trips_no_duplicates', count(*)::BIGINT FROM (
        SELECT DATE_KEY, VENDOR_SK, PICKUP_ZONE_SK FROM all_fact
        GROUP BY DATE_KEY, VENDOR_SK, PICKUP_ZONE_SK HAVING count(*) > 1)
    UNION ALL SELECT 'fact_trips_no_zero_fares', count_if(no_zero_fares)::BIGINT FROM all_fact
    UNION ALL SELECT 'fact_trips_no_impossible_distance', count_if(no_impossible_distance)::BIGINT FROM all_fact
    UNION ALL SELECT 'fact_trips_no_zero_passengers', count_if(no_zero_passengers)::BIGINT FROM all_fact
    UNION ALL SELECT 'fact_trips_no_future_dates', count_if(no_future_dates)::BIGINT FROM all_fact
    UNION ALL SELECT 'fact_trips_no_negative_fares', count_if(no_negative_fares)::BIGINT FROM all_fact
    UNION ALL SELECT 'dim_vendor_scd2_has_current', count(*)::BIGINT FROM (
        SELECT VENDOR_ID FROM dim_vendor GROUP BY VENDOR_ID HAVING sum(IS_CURRENT) = 0)
)
"""

DAILY_REVENUE_SQL = SILVER_CTES + """
SELECT TRIP_DATE, round(sum(TOTAL_AMOUNT::DECIMAL(18, 2)), 2)::DOUBLE AS REVENUE
FROM good GROUP BY TRIP_DATE ORDER BY TRIP_DATE NULLS LAST
"""

TRIPS_BY_PAYMENT_TYPE_SQL = SILVER_CTES + """
SELECT p.PAYMENT_TYPE_NAME, count(*)::BIGINT AS CNT
FROM good g JOIN payments p ON g.PAYMENT_TYPE = p.PAYMENT_TYPE_ID
GROUP BY p.PAYMENT_TYPE_NAME ORDER BY CNT DESC, p.PAYMENT_TYPE_NAME
"""

TRIPS_BY_TIME_BLOCK_SQL = SILVER_CTES + """
SELECT CASE TIME_BLOCK WHEN 'EARLY_MORNING' THEN 'Early M' WHEN 'LATE_NIGHT' THEN 'Late Night'
            WHEN 'MORNING' THEN 'Morning' WHEN 'AFTERNOON' THEN 'Afternoon' WHEN 'EVENING' THEN 'Evening'
            ELSE TIME_BLOCK END AS TIME_BLOCK,
       count(*)::BIGINT AS TRIP_COUNT
FROM good GROUP BY 1 ORDER BY TRIP_COUNT DESC, 1
"""

TRIPS_BY_FARE_CATEGORY_SQL = SILVER_CTES + """
SELECT CASE WHEN FARE_AMOUNT <= 0 THEN 'Zero/Neg' WHEN FARE_AMOUNT <= 10 THEN 'Low'
            WHEN FARE_AMOUNT <= 30 THEN 'Medium' WHEN FARE_AMOUNT <= 60 THEN 'High' ELSE 'Premium' END
           AS FARE_CATEGORY,
       count(*)::BIGINT AS TRIP_COUNT
FROM good GROUP BY 1 ORDER BY TRIP_COUNT DESC, 1
"""

TOP_PICKUP_ZONES_SQL = SILVER_CTES + """
SELECT z.ZONE, count(*)::BIGINT AS TRIP_COUNT
FROM good g JOIN zones z ON g.PICKUP_LOCATION_ID = z.LOCATION_ID
GROUP BY z.ZONE ORDER BY TRIP_COUNT DESC, z.ZONE NULLS LAST LIMIT 10
"""

MONTHLY_REVENUE_BY_BOROUGH_SQL = SILVER_CTES + f"""
SELECT strftime(g.TRIP_DATE, '%Y-%m') AS TRIP_MONTH, z.BOROUGH, count(*)::BIGINT AS TRIPS,
       round(sum(g.TOTAL_AMOUNT::DECIMAL(18, 2)), 2)::DOUBLE AS REVENUE,
       {_avg_half_up("g.FARE_AMOUNT")} AS AVG_FARE
FROM good g LEFT JOIN zones z ON g.PICKUP_LOCATION_ID = z.LOCATION_ID
GROUP BY 1, 2
"""

VENDOR_REVENUE_BY_VERSION_SQL = SILVER_CTES + """
SELECT VENDOR_SK, VERSION_VENDOR_ID AS VENDOR_ID, VERSION_NAME AS VENDOR_NAME, VERSION_NO,
       count(*)::BIGINT AS TRIPS, round(sum(TOTAL_AMOUNT::DECIMAL(18, 2)), 2)::DOUBLE AS REVENUE
FROM published GROUP BY 1, 2, 3, 4
"""

HOURLY_ZONE_DEMAND_SQL = SILVER_CTES + f"""
SELECT PICKUP_LOCATION_ID, PICKUP_HOUR, count(*)::BIGINT AS TRIPS,
       {_avg_half_up("TRIP_DURATION_MIN")} AS AVG_DURATION_MIN,
       round(count(*)::DECIMAL(38, 10) / sum(count(*)) OVER (PARTITION BY PICKUP_LOCATION_ID), 4)::DOUBLE
           AS ZONE_SHARE
FROM good GROUP BY 1, 2
"""

ZONE_PAIR_FLOWS_SQL = SILVER_CTES + f"""
SELECT PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID, count(*)::BIGINT AS TRIPS,
       round(sum(TOTAL_AMOUNT::DECIMAL(18, 2)), 2)::DOUBLE AS REVENUE,
       {_avg_half_up("TRIP_DISTANCE")} AS AVG_DISTANCE
FROM good GROUP BY 1, 2
"""

TIP_RATE_BY_PAYMENT_TYPE_SQL = SILVER_CTES + """
SELECT PAYMENT_TYPE, TIME_BLOCK, count(*)::BIGINT AS TRIPS,
       round(sum(TIP_AMOUNT::DECIMAL(18, 2))::DECIMAL(38, 10) / sum(FARE_AMOUNT::DECIMAL(18, 2)), 4)::DOUBLE
           AS TIP_RATE
FROM good WHERE FARE_AMOUNT > 0 AND TIP_AMOUNT IS NOT NULL GROUP BY 1, 2
"""

SCHEMA_DRIFT_REPORT_SQL = """
SELECT _batch_id, column_name, NON_NULL_ROWS, TOTAL_ROWS FROM (UNPIVOT (
    SELECT _batch_id, count(*)::BIGINT AS TOTAL_ROWS,
           count(PICKUP_LOCATION_ID)::BIGINT AS PICKUP_LOCATION_ID, count(PU_LOCATION_ID)::BIGINT AS PU_LOCATION_ID,
           count(DROPOFF_LOCATION_ID)::BIGINT AS DROPOFF_LOCATION_ID, count(DO_LOCATION_ID)::BIGINT AS DO_LOCATION_ID,
           count(EXTRA)::BIGINT AS EXTRA, count(SURCHARGE)::BIGINT AS SURCHARGE, count(MTA_TAX)::BIGINT AS MTA_TAX,
           count(CONGESTION_SURCHARGE)::BIGINT AS CONGESTION_SURCHARGE
    FROM trip_records GROUP BY _batch_id
) ON PICKUP_LOCATION_ID, PU_LOCATION_ID, DROPOFF_LOCATION_ID, DO_LOCATION_ID, EXTRA, SURCHARGE, MTA_TAX,
     CONGESTION_SURCHARGE
INTO NAME column_name VALUE NON_NULL_ROWS)
"""

QUARANTINE_STATS_SQL = SILVER_CTES + """
SELECT batch_id, total_rows, bad_rows, total_rows - bad_rows AS good_rows,
       CASE WHEN total_rows > 0 THEN (200 * bad_rows * 100 + total_rows) // (2 * total_rows) / 100.0 END AS bad_pct
FROM (
    SELECT b._batch_id AS batch_id, count(f._batch_id)::BIGINT AS total_rows,
           coalesce(sum(CASE WHEN no_zero_fares OR no_impossible_distance OR no_zero_passengers
                                  OR no_future_dates OR no_negative_fares THEN 1 ELSE 0 END), 0)::BIGINT AS bad_rows
    FROM (SELECT DISTINCT _batch_id FROM trip_records) b LEFT JOIN flagged f ON f._batch_id = b._batch_id
    GROUP BY b._batch_id
)
"""

TRIP_ANOMALY_PROFILE_SQL = SILVER_CTES + """
SELECT s._batch_id, count(*)::BIGINT AS ROWS,
       count_if(TRIP_DURATION_MIN < 0)::BIGINT AS NEGATIVE_DURATION,
       count_if(TRIP_DISTANCE = 0)::BIGINT AS ZERO_DISTANCE,
       count_if(s.VENDOR_ID IS NOT NULL AND v.VENDOR_ID IS NULL)::BIGINT AS UNKNOWN_VENDOR,
       count_if(s.PICKUP_LOCATION_ID IS NOT NULL AND z.LOCATION_ID IS NULL)::BIGINT AS UNKNOWN_PICKUP_ZONE,
       count_if(s.VENDOR_ID IS NULL OR PICKUP_DATETIME IS NULL OR DROPOFF_DATETIME IS NULL
                OR s.PICKUP_LOCATION_ID IS NULL OR DROPOFF_LOCATION_ID IS NULL)::BIGINT AS NULL_KEY_PART
FROM silver s LEFT JOIN vendors v ON s.VENDOR_ID = v.VENDOR_ID
LEFT JOIN zones z ON s.PICKUP_LOCATION_ID = z.LOCATION_ID
GROUP BY s._batch_id
"""

CONFORM_TRIP_COLUMNS_SQL = SILVER_CTES + "SELECT * FROM conformed"

ENFORCE_TRIP_TYPES_SQL = SILVER_CTES + "SELECT * FROM typed"

DEDUP_TRIPS_SQL = SILVER_CTES + "SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1"

REDELIVERY_CHANGES_SQL = SILVER_CTES + """
, complete AS (
    SELECT * FROM typed
    WHERE VENDOR_ID IS NOT NULL AND PICKUP_DATETIME IS NOT NULL AND DROPOFF_DATETIME IS NOT NULL
      AND PICKUP_LOCATION_ID IS NOT NULL AND DROPOFF_LOCATION_ID IS NOT NULL
), per_batch AS (
    SELECT VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID, _batch_id, min(_loaded_at) AS loaded, count(*) AS copies, min(FARE_AMOUNT) AS min_fare
    FROM complete GROUP BY VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID, _batch_id
), fares AS (
    SELECT VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID, count(DISTINCT FARE_AMOUNT) + max(CASE WHEN FARE_AMOUNT IS NULL THEN 1 ELSE 0 END) AS n_values
    FROM complete GROUP BY VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID
), ranked_batches AS (
    SELECT *, row_number() OVER (PARTITION BY VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID ORDER BY loaded, _batch_id) AS first_rank,
           row_number() OVER (PARTITION BY VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID ORDER BY loaded DESC, _batch_id DESC) AS last_rank,
           count(*) OVER (PARTITION BY VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID) AS deliveries,
           sum(copies) OVER (PARTITION BY VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID) AS all_copies
    FROM per_batch
)
SELECT f.VENDOR_ID, f.PICKUP_DATETIME, f.DROPOFF_DATETIME, f.PICKUP_LOCATION_ID, f.DROPOFF_LOCATION_ID,
       f._batch_id AS FIRST_BATCH, l._batch_id AS LAST_BATCH, f.deliveries::BIGINT AS DELIVERIES,
       f.all_copies::BIGINT AS COPIES, f.min_fare AS FIRST_FARE, l.min_fare AS LAST_FARE,
       x.n_values > 1 AS FARE_RESTATED
FROM ranked_batches f
JOIN ranked_batches l USING (VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID)
JOIN fares x USING (VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID)
WHERE f.first_rank = 1 AND l.last_rank = 1 AND f.deliveries >= 2
"""

LATE_ARRIVAL_REPORT_SQL = SILVER_CTES + """
SELECT _batch_id, bm AS BATCH_MONTH, count(*)::BIGINT AS ROWS,
       CASE WHEN bm IS NOT NULL THEN count_if(pm < bm)::BIGINT END AS LATE_ROWS,
       CASE WHEN bm IS NOT NULL THEN count_if(pm = bm)::BIGINT END AS ON_TIME_ROWS,
       CASE WHEN bm IS NOT NULL THEN count_if(pm > bm)::BIGINT END AS AHEAD_ROWS,
       count_if(pm IS NULL)::BIGINT AS NO_PICKUP_ROWS
FROM (SELECT _batch_id, strftime(PICKUP_DATETIME, '%Y-%m') AS pm,
             CASE WHEN regexp_full_match(_batch_id, 'batch_[0-9]{4}_[0-9]{2}_[0-9]+')
                  THEN substr(_batch_id, 7, 4) || '-' || substr(_batch_id, 12, 2) END AS bm
      FROM typed)
GROUP BY _batch_id, bm
"""

BATCH_LOAD_AUDIT_SQL = SILVER_CTES + """
, base AS (
    SELECT _batch_id, min(_loaded_at) AS _loaded_at, min(_source_file) AS _source_file, count(*) AS RAW_ROWS
    FROM trip_records GROUP BY _batch_id
), distinct_rows AS (
    SELECT _batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM trip_records) GROUP BY _batch_id
), distinct_keys AS (
    SELECT _batch_id, count(*) AS n FROM (SELECT DISTINCT _batch_id, VENDOR_ID, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_LOCATION_ID, DROPOFF_LOCATION_ID FROM typed) GROUP BY _batch_id
), kept AS (
    SELECT _batch_id, count(*) AS n FROM silver GROUP BY _batch_id
)
SELECT b._batch_id, b._loaded_at, b._source_file, b.RAW_ROWS::BIGINT AS RAW_ROWS,
       (b.RAW_ROWS - r.n)::BIGINT AS EXACT_REPEATS, k.n::BIGINT AS DISTINCT_TRIP_KEYS,
       coalesce(s.n, 0)::BIGINT AS KEPT_IN_SILVER, (k.n - coalesce(s.n, 0))::BIGINT AS SUPERSEDED
FROM base b JOIN distinct_rows r USING (_batch_id) JOIN distinct_keys k USING (_batch_id)
LEFT JOIN kept s USING (_batch_id)
"""

LOOKUP_KEY_CONFLICTS_SQL = """
SELECT 'taxi_vendors' AS table_name, CAST(VENDOR_ID AS VARCHAR) AS key_text, count(*)::BIGINT AS ROWS,
       count(DISTINCT (VENDOR_ID, trim(VENDOR_NAME, ' '), trim(VENDOR_CODE, ' ')))::BIGINT AS VARIANTS
FROM taxi_vendors GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'vendor_name_changes', coalesce(CAST(VENDOR_ID AS VARCHAR), '') || '|' || coalesce(CHANGE_DATE, ''),
       count(*)::BIGINT,
       count(DISTINCT (VENDOR_ID, trim(OLD_NAME, ' '), trim(NEW_NAME, ' '), trim(CHANGE_DATE, ' '),
                       trim(CHANGE_REASON, ' ')))::BIGINT
FROM vendor_name_changes GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'taxi_zones', CAST(LOCATION_ID AS VARCHAR), count(*)::BIGINT,
       count(DISTINCT (LOCATION_ID, trim(ZONE_NAME, ' '), trim(BOROUGH, ' ')))::BIGINT
FROM taxi_zones GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'rate_codes', CAST(RATE_CODE_ID AS VARCHAR), count(*)::BIGINT,
       count(DISTINCT (RATE_CODE_ID, trim(RATE_CODE_NAME, ' ')))::BIGINT
FROM rate_codes GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'payment_types', CAST(PAYMENT_TYPE_ID AS VARCHAR), count(*)::BIGINT,
       count(DISTINCT (PAYMENT_TYPE_ID, trim(PAYMENT_TYPE_NAME, ' ')))::BIGINT
FROM payment_types GROUP BY 2 HAVING count(*) > 1
"""

_TS_TEXT = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?'"

UNPARSABLE_VALUES_REPORT_SQL = f"""
SELECT _batch_id, count(*)::BIGINT AS ROWS,
       count_if(PICKUP_DATETIME IS NOT NULL AND NOT coalesce(regexp_full_match(PICKUP_DATETIME, {_TS_TEXT})
                AND TRY_CAST(replace(PICKUP_DATETIME, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false))::BIGINT
           AS BAD_PICKUP_TEXT,
       count_if(DROPOFF_DATETIME IS NOT NULL AND NOT coalesce(regexp_full_match(DROPOFF_DATETIME, {_TS_TEXT})
                AND TRY_CAST(replace(DROPOFF_DATETIME, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false))::BIGINT
           AS BAD_DROPOFF_TEXT,
       count_if(PASSENGER_COUNT IS NOT NULL AND NOT coalesce(
                regexp_full_match(trim(PASSENGER_COUNT, ' '), '-?[0-9]+(\\.[0-9]+)?')
                AND TRY_CAST(regexp_extract(trim(PASSENGER_COUNT, ' '), '^(-?[0-9]+)', 1) AS INTEGER) IS NOT NULL,
                false))::BIGINT AS BAD_PASSENGER_TEXT,
       count_if(PICKUP_DATETIME IS NULL)::BIGINT AS NULL_PICKUP,
       count_if(DROPOFF_DATETIME IS NULL)::BIGINT AS NULL_DROPOFF,
       count_if(PASSENGER_COUNT IS NULL)::BIGINT AS NULL_PASSENGER
FROM trip_records GROUP BY _batch_id
"""

DAILY_SUMMARY_RECONCILIATION_SQL = SILVER_CTES + """
, s AS (
    SELECT TRIP_DATE, sum(n)::BIGINT AS SUMMARY_TRIPS, sum(rev) AS rev FROM (
        SELECT TRIP_DATE, PICKUP_LOCATION_ID, count(*) AS n, sum(TOTAL_AMOUNT::DECIMAL(18, 2)) AS rev
        FROM silver GROUP BY 1, 2) GROUP BY 1
), f AS (
    SELECT TRIP_DATE, count(*)::BIGINT AS FACT_TRIPS, sum(TOTAL_AMOUNT::DECIMAL(18, 2)) AS rev
    FROM all_fact GROUP BY 1
)
SELECT coalesce(s.TRIP_DATE, f.TRIP_DATE) AS TRIP_DATE, coalesce(SUMMARY_TRIPS, 0) AS SUMMARY_TRIPS,
       coalesce(FACT_TRIPS, 0) AS FACT_TRIPS, s.rev::DOUBLE AS SUMMARY_REVENUE, f.rev::DOUBLE AS FACT_REVENUE,
       coalesce(SUMMARY_TRIPS, 0) = coalesce(FACT_TRIPS, 0) AND s.rev IS NOT DISTINCT FROM f.rev AS MATCHES
FROM s FULL OUTER JOIN f ON s.TRIP_DATE IS NOT DISTINCT FROM f.TRIP_DATE
"""

BATCH_SCOPED_DQ_CHECKS_SQL = SILVER_CTES + """
SELECT _batch_id, test_name, result_value, CASE WHEN result_value = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (UNPIVOT (
    SELECT _batch_id,
           count_if(DATE_KEY IS NULL)::BIGINT AS fact_trips_no_null_date_key,
           count_if(VENDOR_SK IS NULL)::BIGINT AS fact_trips_no_null_vendor_sk,
           count_if(no_zero_fares)::BIGINT AS fact_trips_no_zero_fares,
           count_if(no_impossible_distance)::BIGINT AS fact_trips_no_impossible_distance,
           count_if(no_zero_passengers)::BIGINT AS fact_trips_no_zero_passengers,
           count_if(no_future_dates)::BIGINT AS fact_trips_no_future_dates,
           count_if(no_negative_fares)::BIGINT AS fact_trips_no_negative_fares
    FROM all_fact GROUP BY _batch_id
) ON COLUMNS(* EXCLUDE (_batch_id)) INTO NAME test_name VALUE result_value)
"""

TABLE_ROW_COUNTS_SQL = SILVER_CTES + """
SELECT 'silver' AS layer, 'silver_trips' AS table_name, (SELECT count(*) FROM silver)::BIGINT AS row_count
UNION ALL SELECT 'silver', 'silver_vendors', (SELECT count(*) FROM vendors)
UNION ALL SELECT 'silver', 'silver_zones', (SELECT count(*) FROM zones)
UNION ALL SELECT 'silver', 'silver_rate_codes', (SELECT count(*) FROM rates)
UNION ALL SELECT 'silver', 'silver_payment_types', (SELECT count(*) FROM payments)
UNION ALL SELECT 'silver', 'silver_vendor_changes', (SELECT count(*) FROM changes)
UNION ALL SELECT 'gold', 'dim_date', (SELECT count(DISTINCT TRIP_DATE) + max(CASE WHEN TRIP_DATE IS NULL THEN 1 ELSE 0 END)
                                      FROM silver)
UNION ALL SELECT 'gold', 'dim_vendor_scd2', (SELECT count(*) FROM dim_vendor)
UNION ALL SELECT 'gold', 'dim_taxi_zone', (SELECT count(*) FROM dim_zone)
UNION ALL SELECT 'gold', 'dim_rate_code', (SELECT count(*) FROM rates)
UNION ALL SELECT 'gold', 'dim_payment_type', (SELECT count(*) FROM payments)
UNION ALL SELECT 'gold', 'dim_time_block', (SELECT count(DISTINCT TIME_BLOCK) FROM silver)
UNION ALL SELECT 'gold', 'fact_trips', (SELECT count(*) FROM all_fact)
UNION ALL SELECT 'gold', 'fact_daily_zone_summary',
          (SELECT count(*) FROM (SELECT DISTINCT TRIP_DATE, PICKUP_LOCATION_ID FROM silver))
"""

REFERENCE_SQL = {
    "dim_date": DIM_DATE_SQL,
    "dim_date_calendar": DIM_DATE_CALENDAR_SQL,
    "dim_vendor_scd2": DIM_VENDOR_SCD2_SQL,
    "dim_taxi_zone": DIM_TAXI_ZONE_SQL,
    "dim_rate_code": DIM_RATE_CODE_SQL,
    "dim_payment_type": DIM_PAYMENT_TYPE_SQL,
    "dim_time_block": DIM_TIME_BLOCK_SQL,
    "silver_vendors": SILVER_VENDORS_SQL,
    "silver_vendor_changes": SILVER_VENDOR_CHANGES_SQL,
    "vendor_history_report": VENDOR_HISTORY_REPORT_SQL,
    "point_in_time_vendor_lookup": POINT_IN_TIME_VENDOR_LOOKUP_SQL,
    "dq_checks": DQ_CHECKS_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "trips_by_payment_type": TRIPS_BY_PAYMENT_TYPE_SQL,
    "trips_by_time_block": TRIPS_BY_TIME_BLOCK_SQL,
    "trips_by_fare_category": TRIPS_BY_FARE_CATEGORY_SQL,
    "top_pickup_zones": TOP_PICKUP_ZONES_SQL,
    "monthly_revenue_by_borough": MONTHLY_REVENUE_BY_BOROUGH_SQL,
    "vendor_revenue_by_version": VENDOR_REVENUE_BY_VERSION_SQL,
    "hourly_zone_demand": HOURLY_ZONE_DEMAND_SQL,
    "zone_pair_flows": ZONE_PAIR_FLOWS_SQL,
    "tip_rate_by_payment_type": TIP_RATE_BY_PAYMENT_TYPE_SQL,
    "schema_drift_report": SCHEMA_DRIFT_REPORT_SQL,
    "quarantine_stats": QUARANTINE_STATS_SQL,
    "trip_anomaly_profile": TRIP_ANOMALY_PROFILE_SQL,
    "conform_trip_columns": CONFORM_TRIP_COLUMNS_SQL,
    "enforce_trip_types": ENFORCE_TRIP_TYPES_SQL,
    "dedup_trips": DEDUP_TRIPS_SQL,
    "redelivery_changes": REDELIVERY_CHANGES_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "batch_load_audit": BATCH_LOAD_AUDIT_SQL,
    "lookup_key_conflicts": LOOKUP_KEY_CONFLICTS_SQL,
    "unparsable_values_report": UNPARSABLE_VALUES_REPORT_SQL,
    "daily_summary_reconciliation": DAILY_SUMMARY_RECONCILIATION_SQL,
    "batch_scoped_dq_checks": BATCH_SCOPED_DQ_CHECKS_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "silver_trips": SILVER_TRIPS_SQL,
    "trips_by_borough": TRIPS_BY_BOROUGH_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "fact_daily_zone_summary": FACT_DAILY_ZONE_SUMMARY_SQL,
    "quarantine_rule_breakdown": QUARANTINE_RULE_BREAKDOWN_SQL,
}
