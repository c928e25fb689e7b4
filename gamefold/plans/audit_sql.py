"""Reference SQL for the audit jobs, over tables registered under their names.

The tests run these on DuckDB and compare them with the Spark jobs.
"""

from gamefold.plans.sql import (
    CLEANED_INPUTS_USE_ZERO,
    MERGED_ALL,
    MERGED_ONE,
    TITLE_TOTALS,
    with_blocks,
)

_CLEANED = with_blocks(CLEANED_INPUTS_USE_ZERO)
_TITLES = with_blocks(CLEANED_INPUTS_USE_ZERO, TITLE_TOTALS)

ACTIVITY_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"{nan} AS nan_count, {empty} AS empty_count FROM play_log"
    for c, nan, empty in [
        ("user_id", "CAST(0 AS BIGINT)", "CAST(0 AS BIGINT)"),
        ("game_name", "CAST(0 AS BIGINT)", "count(*) FILTER (WHERE game_name = '')"),
        ("operation", "CAST(0 AS BIGINT)", "count(*) FILTER (WHERE operation = '')"),
        ("value", "count(*) FILTER (WHERE isnan(value))", "CAST(0 AS BIGINT)"),
        ("extra", "CAST(0 AS BIGINT)", "CAST(0 AS BIGINT)"),
        ("event_time", "CAST(0 AS BIGINT)", "CAST(0 AS BIGINT)"),
        ("received_at", "CAST(0 AS BIGINT)", "CAST(0 AS BIGINT)"),
    ]
)

OPERATION_MIX_AUDIT_SQL = """
SELECT operation, count(*) AS rows, coalesce(operation IN ('purchase', 'play'), false) AS recognized
FROM play_log GROUP BY operation"""

HOURS_PER_USER_SQL = _CLEANED + """
SELECT user_id,
       count(DISTINCT CASE WHEN operation = 'play' THEN game_name END) AS titles_played,
       sum(CASE WHEN operation = 'play' THEN value ELSE 0.0 END) AS play_hours,
       sum(CASE WHEN operation = 'purchase' THEN value ELSE 0.0 END) AS units
FROM activity GROUP BY user_id"""

BUYERS_NEVER_PLAYED_SQL = with_blocks(CLEANED_INPUTS_USE_ZERO, """
per_user AS (
  SELECT game_name, user_id, bool_or(operation = 'purchase') AS bought,
         bool_or(operation = 'play') AS played
  FROM activity GROUP BY game_name, user_id
)""") + """
SELECT game_name AS name, count(*) FILTER (WHERE bought) AS buyers,
       count(*) FILTER (WHERE bought AND NOT played) AS never_played
FROM per_user GROUP BY game_name HAVING count(*) FILTER (WHERE bought) > 0"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(DISTINCT user_id) AS active_users,
       count(*) AS rows
FROM play_log WHERE event_time IS NOT NULL GROUP BY 1"""

UNMATCHED_TITLES_SQL = """
WITH a AS (
  SELECT game_name AS title, count(*) AS n FROM play_log WHERE game_name IS NOT NULL GROUP BY 1
), s AS (
  SELECT name AS title, count(*) AS n FROM release_sales WHERE name IS NOT NULL GROUP BY 1
)
SELECT title, 'activity_only' AS side, n AS row_count FROM a WHERE title NOT IN (SELECT title FROM s)
UNION ALL
SELECT title, 'sales_only', n FROM s WHERE title NOT IN (SELECT title FROM a)"""

TITLE_RELEASE_FANOUT_SQL = _TITLES + """
SELECT t.name, c.m AS tuples, t.played AS play_hours, t.users AS players,
       t.played * c.m AS merged_play_hours, t.users * c.m AS merged_players
FROM titles t JOIN copies c ON c.name = t.name"""

MERGE_RECONCILIATION_SQL = with_blocks(CLEANED_INPUTS_USE_ZERO, TITLE_TOTALS, MERGED_ALL) + """
SELECT (SELECT count(*) FROM sales) AS sales_rows,
       (SELECT count(*) FROM merged WHERE platform = 'steam' AND release_id IS NULL) AS steam_rows,
       (SELECT count(*) FROM merged) AS merged_rows,
       (SELECT count(*) FROM sales)
         + (SELECT coalesce(sum(coalesce(c.m, 1)), 0) FROM titles t LEFT JOIN copies c ON c.name = t.name)
         AS expected_rows,
       (SELECT coalesce(sum(CASE WHEN operation = 'purchase' THEN value ELSE 0.0 END), 0.0) FROM activity)
         AS purchase_units,
       (SELECT coalesce(sum(global_sales * 1000000.0), 0.0) FROM merged
         WHERE platform = 'steam' AND release_id IS NULL) AS merged_units"""

REGIONAL_SALES_BY_PLATFORM_SQL = _CLEANED + """
SELECT platform, sum(na_sales) AS na_sales, sum(eu_sales) AS eu_sales, sum(jp_sales) AS jp_sales,
       sum(other_sales) AS other_sales, sum(global_sales) AS global_sales
FROM sales GROUP BY platform"""

ENGAGEMENT_BY_PUBLISHER_SQL = with_blocks(CLEANED_INPUTS_USE_ZERO, TITLE_TOTALS, MERGED_ONE) + """
SELECT publisher, count(DISTINCT name) AS titles, sum(total_play_hours) AS play_hours,
       sum(unique_player_on_steam) AS players, sum(global_sales * 1000000.0) AS units
FROM merged WHERE platform = 'steam' AND release_id IS NULL GROUP BY publisher"""

TOP_TITLES_BY_PLAY_HOURS_SQL = _TITLES + """
SELECT CAST(row_number() OVER (ORDER BY played DESC, name ASC) AS INTEGER) AS rank,
       name, played AS total_play_hours
FROM titles QUALIFY rank <= 20"""

TITLE_DAILY_ENGAGEMENT_SQL = """
WITH events AS (
  SELECT DISTINCT user_id, game_name, operation, value, extra, event_time FROM play_log
  WHERE event_time IS NOT NULL AND game_name IS NOT NULL
)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, game_name,
       count(*) FILTER (WHERE operation = 'purchase') AS purchases,
       sum(CASE WHEN operation = 'play' AND value IS NOT NULL THEN value ELSE 0.0 END) AS play_hours,
       count(DISTINCT user_id) AS players
FROM events GROUP BY 1, 2"""

PLAYER_RETENTION_BY_MONTH_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', event_time) AS month
  FROM play_log WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), cohorts AS (
  SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(datediff('month', c.cohort_month, a.month) AS INT) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active_users,
       count(*) / any_value(s.cohort_size) AS retention
FROM active a JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_month)
GROUP BY ALL
"""

TITLES_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT user_id, game_name AS title FROM play_log
  WHERE operation = 'purchase' AND user_id IS NOT NULL AND game_name <> ''
), everyone AS (SELECT count(DISTINCT user_id) AS n FROM bought),
buyers AS (SELECT title, count(*) AS n FROM bought GROUP BY title),
pairs AS (
  SELECT a.title, b.title AS other_title, count(*) AS buyers_both
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.title <> b.title GROUP BY 1, 2
)
SELECT p.title, p.other_title, p.buyers_both, p.buyers_both / e.n AS support,
       p.buyers_both / a.n AS confidence, (p.buyers_both / a.n) / (b.n / e.n) AS lift
FROM pairs p CROSS JOIN everyone e JOIN buyers a ON a.title = p.title JOIN buyers b ON b.title = p.other_title
WHERE 100 * p.buyers_both >= e.n
"""
