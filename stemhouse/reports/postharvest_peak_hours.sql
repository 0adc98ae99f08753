WITH hours AS (
    SELECT postharvest_id, system_ts::DATE AS system_date, hour(system_ts)::INTEGER AS hour,
           coalesce(sum(stems), 0)::BIGINT AS hour_stems
    FROM movements
    WHERE movement_type_id IN ('EP', 'RI', 'AP') AND system_ts IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT postharvest_id, system_date, sum(hour_stems)::BIGINT AS stems,
           count(*)::INTEGER AS active_hours, first(hour ORDER BY hour_stems DESC, hour) AS peak_hour,
           max(hour_stems) AS peak_stems
    FROM hours
    GROUP BY ALL
)
SELECT *, (sum(stems) OVER (
    PARTITION BY postharvest_id ORDER BY system_date RANGE INTERVAL 6 DAYS PRECEDING
))::BIGINT AS trailing_week_stems
FROM days
