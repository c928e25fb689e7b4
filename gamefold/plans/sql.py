"""Reference SQL for the merge and report jobs.

Each constant restates what a job returns as one SQL query over the project's
tables, registered as views under their own names (``play_log``,
``release_sales``).  The tests run them on DuckDB and compare with the Spark
jobs.  The text is shared through a few building blocks so that every query
states the same cleaning and merge rules.
"""

# The cleaned inputs under the use-zero policy: exact duplicates removed, then
# nulls filled with 0 or ''.
CLEANED_INPUTS_USE_ZERO = """
activity AS (
  SELECT coalesce(user_id, 0) AS user_id, coalesce(game_name, '') AS game_name,
         coalesce(operation, '') AS operation, coalesce(value, 0.0) AS value,
         coalesce(extra, 0) AS extra
  FROM (SELECT DISTINCT user_id, game_name, operation, value, extra FROM play_log) d
), sales AS (
  SELECT coalesce(release_id, 0) AS release_id, coalesce(name, '') AS name,
         coalesce(platform, '') AS platform, coalesce(year, '') AS year,
         coalesce(genre, '') AS genre, coalesce(publisher, '') AS publisher,
         coalesce(na_sales, 0.0) AS na_sales, coalesce(eu_sales, 0.0) AS eu_sales,
         coalesce(jp_sales, 0.0) AS jp_sales, coalesce(other_sales, 0.0) AS other_sales,
         coalesce(global_sales, 0.0) AS global_sales
  FROM (SELECT DISTINCT * FROM release_sales) d
)"""

# The cleaned inputs under the drop-row policy.
CLEANED_INPUTS_DROP_ROW = """
activity AS (
  SELECT DISTINCT user_id, game_name, operation, value, extra FROM play_log
  WHERE user_id IS NOT NULL AND game_name IS NOT NULL AND operation IS NOT NULL
    AND value IS NOT NULL AND extra IS NOT NULL
), sales AS (
  SELECT DISTINCT * FROM release_sales
  WHERE release_id IS NOT NULL AND name IS NOT NULL AND platform IS NOT NULL
    AND year IS NOT NULL AND genre IS NOT NULL AND publisher IS NOT NULL
    AND na_sales IS NOT NULL AND eu_sales IS NOT NULL AND jp_sales IS NOT NULL
    AND other_sales IS NOT NULL AND global_sales IS NOT NULL
)"""

# Per activity title: units bought, hours played and distinct users.
TITLE_TOTALS = """
titles AS (
  SELECT game_name AS name,
         coalesce(sum(CASE WHEN operation = 'purchase' THEN value ELSE 0.0 END), 0.0) AS units,
         coalesce(sum(CASE WHEN operation = 'play' THEN value ELSE 0.0 END), 0.0) AS played,
         count(DISTINCT user_id) AS users
  FROM activity GROUP BY game_name
), releases AS (
  SELECT DISTINCT name, platform, year, genre, publisher FROM sales
), copies AS (
  SELECT name, count(*) AS m FROM releases GROUP BY name
)"""

# The merged table: sales rows plus one activity row per attribute tuple.
MERGED_ALL = """
stacked AS (
  SELECT release_id, name, platform, year, genre, publisher, na_sales, eu_sales,
         jp_sales, other_sales, global_sales FROM sales
  UNION ALL
  SELECT NULL, t.name, 'steam', NULL, r.genre, r.publisher, NULL, NULL, NULL, NULL,
         t.units / 1000000
  FROM titles t LEFT JOIN releases r ON r.name = t.name
), merged AS (
  SELECT s.*, coalesce(c.m, 1) * t.played AS total_play_hours,
         CAST(coalesce(c.m, 1) * t.users AS BIGINT) AS unique_player_on_steam
  FROM stacked s LEFT JOIN titles t ON t.name = s.name LEFT JOIN copies c ON c.name = s.name
)"""

# The merged table with one activity row per title and unmultiplied metrics.
MERGED_ONE = """
firsts AS (
  SELECT name, genre, publisher FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY platform, year, genre, publisher) AS rn
    FROM releases) x WHERE rn = 1
), stacked AS (
  SELECT release_id, name, platform, year, genre, publisher, na_sales, eu_sales,
         jp_sales, other_sales, global_sales FROM sales
  UNION ALL
  SELECT NULL, t.name, 'steam', NULL, f.genre, f.publisher, NULL, NULL, NULL, NULL,
         t.units / 1000000
  FROM titles t LEFT JOIN firsts f ON f.name = t.name
), merged AS (
  SELECT s.*, t.played AS total_play_hours, CAST(t.users AS BIGINT) AS unique_player_on_steam
  FROM stacked s LEFT JOIN titles t ON t.name = s.name
)"""


def with_blocks(*blocks: str) -> str:
    return "WITH " + ",".join(blocks) + "\n"


MERGED_USE_ZERO = with_blocks(CLEANED_INPUTS_USE_ZERO, TITLE_TOTALS, MERGED_ALL)


def top_with_other(dim: str) -> str:
    """Top-20 totals of ``dim`` over ``merged`` plus an ``Other`` row."""
    return f"""
totals AS (
  SELECT {dim} AS k, sum(global_sales) AS total FROM merged GROUP BY {dim}
), kept AS (
  SELECT k FROM totals ORDER BY total DESC NULLS LAST, k ASC NULLS LAST LIMIT 20
)
SELECT CASE WHEN kept.k IS NOT NULL THEN totals.k ELSE 'Other {dim}' END AS {dim},
       sum(total) AS total_global_sales
FROM totals LEFT JOIN kept ON kept.k = totals.k GROUP BY 1"""


def points(metric: str, keep_key: bool = False) -> str:
    key = "name, " if keep_key else ""
    return f"""
SELECT {key}sum(global_sales) AS total_sales, max({metric}) AS {metric}
FROM merged WHERE {metric} IS NOT NULL AND global_sales IS NOT NULL GROUP BY name"""


CLEAN_ACTIVITY_USE_ZERO_SQL = with_blocks(CLEANED_INPUTS_USE_ZERO) + "SELECT * FROM activity"
CLEAN_ACTIVITY_DROP_ROW_SQL = with_blocks(CLEANED_INPUTS_DROP_ROW) + "SELECT * FROM activity"
CLEAN_SALES_USE_ZERO_SQL = with_blocks(CLEANED_INPUTS_USE_ZERO) + "SELECT * FROM sales"
CLEAN_SALES_DROP_ROW_SQL = with_blocks(CLEANED_INPUTS_DROP_ROW) + "SELECT * FROM sales"
DEDUP_ACTIVITY_SQL = "SELECT DISTINCT user_id, game_name, operation, value, extra FROM play_log"
FILL_ACTIVITY_NULLS_SQL = """
SELECT coalesce(user_id, 0) AS user_id, coalesce(game_name, '') AS game_name,
       coalesce(operation, '') AS operation, coalesce(value, 0.0) AS value,
       coalesce(extra, 0) AS extra FROM play_log"""
DROP_ACTIVITY_NULL_ROWS_SQL = """
SELECT user_id, game_name, operation, value, extra FROM play_log
WHERE user_id IS NOT NULL AND game_name IS NOT NULL AND operation IS NOT NULL
  AND value IS NOT NULL AND extra IS NOT NULL"""
DISTINCT_TITLE_ATTRIBUTES_SQL = (
    with_blocks(CLEANED_INPUTS_USE_ZERO) + "SELECT DISTINCT name, platform, year, genre, publisher FROM sales"
)
ACTIVITY_ROLLUP_SQL = with_blocks(CLEANED_INPUTS_USE_ZERO, TITLE_TOTALS) + """
SELECT name, 'steam' AS platform, units / 1000000 AS global_sales, played AS total_play_hours,
       users AS unique_player_on_steam FROM titles"""
MERGED_TABLE_SQL = MERGED_USE_ZERO + "SELECT * FROM merged"
MERGED_ONE_ATTRIBUTE_SQL = (
    with_blocks(CLEANED_INPUTS_USE_ZERO, TITLE_TOTALS, MERGED_ONE) + "SELECT * FROM merged"
)
MERGED_DROP_ROW_SQL = with_blocks(CLEANED_INPUTS_DROP_ROW, TITLE_TOTALS, MERGED_ALL) + "SELECT * FROM merged"
SALES_BY_GENRE_SQL = MERGED_USE_ZERO.rstrip() + "," + top_with_other("genre")
SALES_BY_PLATFORM_SQL = MERGED_USE_ZERO.rstrip() + "," + top_with_other("platform")
SALES_BY_PUBLISHER_SQL = MERGED_USE_ZERO.rstrip() + "," + top_with_other("publisher")
SALES_BY_YEAR_SQL = MERGED_USE_ZERO.rstrip() + "," + top_with_other("year")
SALES_BY_PUBLISHER_UNKNOWN_BUCKET_SQL = MERGED_USE_ZERO.rstrip() + """,
totals AS (
  SELECT publisher AS k, sum(global_sales) AS total FROM merged GROUP BY publisher
), kept AS (
  SELECT k FROM totals WHERE k IS NOT NULL ORDER BY total DESC NULLS LAST, k ASC LIMIT 20
)
SELECT CASE WHEN kept.k IS NOT NULL THEN totals.k
            WHEN totals.k IS NULL THEN 'Unknown publisher' ELSE 'Other publisher' END AS publisher,
       sum(total) AS total_global_sales
FROM totals LEFT JOIN kept ON kept.k = totals.k GROUP BY 1"""
SALES_VS_PLAY_HOURS_SQL = MERGED_USE_ZERO + points("total_play_hours")
SALES_VS_UNIQUE_PLAYERS_SQL = MERGED_USE_ZERO + points("unique_player_on_steam")
SALES_VS_PLAY_HOURS_KEYED_SQL = MERGED_USE_ZERO + points("total_play_hours", keep_key=True)
REPORT_SUITE_SQL = MERGED_USE_ZERO.rstrip() + """,
genre_totals AS (SELECT genre AS k, sum(global_sales) AS total FROM merged GROUP BY genre),
genre_kept AS (SELECT k FROM genre_totals ORDER BY total DESC NULLS LAST, k ASC NULLS LAST LIMIT 20),
platform_totals AS (SELECT platform AS k, sum(global_sales) AS total FROM merged GROUP BY platform),
platform_kept AS (SELECT k FROM platform_totals ORDER BY total DESC NULLS LAST, k ASC NULLS LAST LIMIT 20),
publisher_totals AS (SELECT publisher AS k, sum(global_sales) AS total FROM merged GROUP BY publisher),
publisher_kept AS (SELECT k FROM publisher_totals ORDER BY total DESC NULLS LAST, k ASC NULLS LAST LIMIT 20)
SELECT 'sales_per_genre' AS report, CASE WHEN g.k IS NOT NULL THEN t.k ELSE 'Other genre' END AS label,
       sum(t.total) AS total, CAST(NULL AS DOUBLE) AS metric
FROM genre_totals t LEFT JOIN genre_kept g ON g.k = t.k GROUP BY 2
UNION ALL
SELECT 'sales_per_platform', CASE WHEN g.k IS NOT NULL THEN t.k ELSE 'Other platform' END,
       sum(t.total), CAST(NULL AS DOUBLE)
FROM platform_totals t LEFT JOIN platform_kept g ON g.k = t.k GROUP BY 2
UNION ALL
SELECT 'sales_per_publisher', CASE WHEN g.k IS NOT NULL THEN t.k ELSE 'Other publisher' END,
       sum(t.total), CAST(NULL AS DOUBLE)
FROM publisher_totals t LEFT JOIN publisher_kept g ON g.k = t.k GROUP BY 2
UNION ALL
SELECT 'sales_vs_total_play_hours', CAST(NULL AS VARCHAR), sum(global_sales), max(total_play_hours)
FROM merged WHERE total_play_hours IS NOT NULL AND global_sales IS NOT NULL GROUP BY name
UNION ALL
SELECT 'sales_vs_unique_player_on_steam', CAST(NULL AS VARCHAR), sum(global_sales),
       CAST(max(unique_player_on_steam) AS DOUBLE)
FROM merged WHERE unique_player_on_steam IS NOT NULL AND global_sales IS NOT NULL GROUP BY name"""
PUBLISHER_PLATFORM_SALES_SQL = MERGED_USE_ZERO + """
SELECT publisher, platform, sum(global_sales) AS total_global_sales, count(*) AS rows
FROM merged GROUP BY publisher, platform"""

SALES_BY_GENRE_DROP_ROW_SQL = (
    with_blocks(CLEANED_INPUTS_DROP_ROW, TITLE_TOTALS, MERGED_ALL).rstrip() + "," + top_with_other("genre")
)
MERGED_BY_YEAR_PLATFORM_SQL = (
    MERGED_USE_ZERO + "SELECT year, platform, sum(global_sales) AS total_global_sales FROM merged GROUP BY ALL"
)
