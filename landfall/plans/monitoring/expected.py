"""Expected results of the monitoring jobs, as DuckDB SQL."""


def _datapoints_query(start: str) -> str:
    return f"""(
        SELECT service, resource, metric, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket,
               count(*) AS n, sum(value) AS added, avg(value) AS mean
        FROM service_metrics
        WHERE value IS NOT NULL AND ts >= '{start}' AND ts < '2025-12-19 18:00:00' GROUP BY ALL)"""


def _count_occurrences(substring: str) -> str:
    return f"coalesce(sum(len(string_split(message, $${substring}$$)) - 1), 0)::BIGINT"


SERVICE_METRIC_TOTALS = f"""
WITH watched AS (
    SELECT DISTINCT service, resource, unnest(CASE service
        WHEN 'function' THEN ['Invocations', 'Errors', 'Throttles', 'Duration']
        WHEN 'delivery' THEN ['IncomingRecords', 'DeliveryToS3.Records',
                              'DeliveryToS3Tables.Records', 'DeliveryToIceberg.Records'] END) metric
    FROM service_metrics)
SELECT service, resource, metric, count(bucket) AS buckets,
       coalesce(sum(CASE WHEN metric = 'Duration' THEN mean ELSE added END), 0) AS total,
       sum(added) / sum(n) AS mean_value
FROM watched LEFT JOIN {_datapoints_query("2025-12-19 17:00:00")} USING (service, resource, metric)
GROUP BY ALL
"""

DELIVERY_METRIC_LATEST = f"""
WITH watched AS (
    SELECT DISTINCT service, resource,
           unnest(['DeliveryToIceberg.Records', 'DeliveryToIceberg.Success',
                   'DeliveryToIceberg.DataFreshness', 'IncomingRecords', 'ProcessingErrors']) metric
    FROM service_metrics WHERE service = 'delivery')
SELECT resource, metric, bucket AS bucket_start,
       CASE WHEN metric LIKE '%Records%' THEN added ELSE mean END AS value
FROM watched LEFT JOIN {_datapoints_query("2025-12-19 16:00:00")} USING (service, resource, metric)
QUALIFY row_number() OVER (PARTITION BY resource, metric ORDER BY bucket DESC) = 1
"""

MAINTENANCE_WINDOW_REPORT = """
WITH hourly AS (
    SELECT resource, metric, date_trunc('hour', ts) AS clock_hour, avg(value) AS mean
    FROM service_metrics
    WHERE service = 'warehouse' AND value IS NOT NULL
      AND metric IN ('DatabaseConnections', 'CPUUtilization', 'NetworkReceiveThroughput')
      AND ts >= '2025-12-12 18:00:00' AND ts < '2025-12-19 18:00:00'
    GROUP BY ALL),
profile AS (
    SELECT resource, hour(clock_hour)::INT AS hour_of_day,
           avg(mean) FILTER (metric = 'DatabaseConnections') AS avg_connections,
           avg(mean) FILTER (metric = 'CPUUtilization') AS avg_cpu,
           avg(mean) FILTER (metric = 'NetworkReceiveThroughput') / 1048576 AS avg_network_mb
    FROM hourly GROUP BY ALL)
SELECT *, coalesce(round(avg_connections, 9) < 5 AND round(avg_cpu, 9) < 20, false) AS is_low,
       row_number() OVER (PARTITION BY resource
                          ORDER BY round(avg_connections, 9) NULLS LAST, hour_of_day)::INT
           AS quiet_rank
FROM profile
"""

MAINTENANCE_WINDOW_ADVICE = f"""
SELECT resource, bool_or(is_low) AS has_low_hour,
       coalesce(list(hour_of_day ORDER BY hour_of_day) FILTER (is_low), []) AS low_hours,
       arg_min(hour_of_day, quiet_rank) FILTER (avg_connections IS NOT NULL) AS quietest_hour,
       arg_max(hour_of_day, quiet_rank) FILTER (avg_connections IS NOT NULL) AS busiest_hour,
       max(avg_connections) AS peak_connections
FROM ({MAINTENANCE_WINDOW_REPORT}) GROUP BY resource
"""

LOG_ERROR_DIAGNOSIS = f"""
SELECT log_group, count(*) AS events,
       {_count_occurrences("'NoneType' object has no attribute 'get'")} AS none_body,
       CASE WHEN bool_or(message LIKE '%AttributeError%') THEN {_count_occurrences("request_id")}
            ELSE 0 END AS context_errors,
       CASE WHEN bool_or(message ILIKE '%sqs:sendmessage%') THEN {_count_occurrences("AccessDenied")}
            ELSE 0 END AS queue_denied,
       {_count_occurrences("500")} AS count_500, {_count_occurrences("200")} AS count_200
FROM service_logs GROUP BY log_group
"""

DELIVERY_ERROR_CAUSES = """
WITH known AS (
    SELECT *, 'permissions' AS cause FROM service_logs WHERE message LIKE '%AccessDenied%'
    UNION ALL SELECT *, 'catalog' FROM service_logs WHERE message LIKE '%NoSuchTable%'
    UNION ALL
    SELECT *, 'schema_mismatch' FROM service_logs WHERE message LIKE '%SchemaEvolutionException%'
    UNION ALL
    SELECT *, 'transformation' FROM service_logs WHERE message LIKE '%InvalidRecordFormat%')
SELECT log_group, cause, count(*) AS events, epoch_ms(min(ts_ms)) AS first_seen,
       epoch_ms(max(ts_ms)) AS last_seen
FROM (FROM known UNION ALL
      SELECT *, 'other' FROM service_logs ANTI JOIN known USING (event_id)
      WHERE message LIKE '%ERROR%')
GROUP BY ALL
"""

LOG_ERROR_SEARCH = """
SELECT event_id, log_group,
       row_number() OVER (PARTITION BY log_group ORDER BY ts_ms DESC, event_id DESC)::INT AS place,
       log_stream, epoch_ms(ts_ms) AS logged_at, message,
       count(*) OVER (PARTITION BY log_group) AS matches
FROM service_logs WHERE message LIKE '%ERROR%' AND logged_at >= '2025-12-18 18:00:00'
QUALIFY place <= 10
"""

LOG_STREAM_TAIL = """
WITH streams AS (
    SELECT log_group, log_stream,
           row_number() OVER (PARTITION BY log_group ORDER BY max(ts_ms) DESC, log_stream)::INT
               AS stream_place
    FROM service_logs GROUP BY log_group, log_stream)
SELECT event_id, log_group, log_stream, stream_place,
       row_number() OVER (PARTITION BY log_group, log_stream
                          ORDER BY ts_ms DESC, event_id DESC)::INT AS event_place,
       epoch_ms(ts_ms) AS logged_at, message
FROM service_logs JOIN streams USING (log_group, log_stream)
WHERE stream_place <= 5 QUALIFY event_place <= 5
"""
