"""Reference SQL (DuckDB dialect) for the tag-hit jobs, used by the tests as an
independent statement of what the jobs return.

Tables are visible as views under their own names.  The texts spell out every
rule directly (string splitting, rounding, snapshot choice, aliases) instead of
reusing the Spark code, so that a disagreement points at a real difference.
Run time is fixed to the jobs' default, 2024-03-16 02:00:00 UTC.
"""

# Latest snapshot of every (id_type, source).
SNAPSHOT_CTE = """
snap AS (
  SELECT m.* FROM id_mapping m
  JOIN (SELECT id_type, source, max(version) AS v FROM id_mapping GROUP BY id_type, source) x
    ON m.id_type = x.id_type AND m.source = x.source AND m.version = x.v
)"""

# Plain-feed items of every source except unicom_proxy, plus unicom_proxy's items.
PLAIN_ITEMS_CTE = """
plain AS (
  SELECT lower(trim(id)) AS key, source AS raw_source,
         CASE WHEN source IN ('unicom_proxy', 'guangdong_mobile_proxy', 'jiangsu_mobile_new') THEN tag
              ELSE split_part(tag, '#', 1) END AS tag_list,
         CASE WHEN source IN ('unicom', 'henan_mobile') THEN tag_limit_version ELSE '' END AS tag_limit_version,
         load_day, CASE WHEN source = 'guangdong_mobile_new' THEN 'guangdong_mobile' ELSE source END AS source,
         model_type, day,
         CASE WHEN source IN ('guangdong_mobile_new', 'guangdong_mobile_proxy') THEN 'guangdong_mobile'
              WHEN source = 'jiangsu_mobile_new' THEN 'jiangsu_mobile'
              WHEN source = 'unicom_proxy' THEN 'unicom' ELSE source END AS map_source,
         tag AS raw_tag
  FROM tag_feed WHERE {scope}
),
plain_pieces AS (
  SELECT key, map_source, tag_limit_version, load_day, source, model_type, day,
         string_split(unnest(string_split(tag_list, ',')), ':') AS parts
  FROM plain WHERE raw_source <> 'unicom_proxy'
),
proxy_pieces AS (
  SELECT key, map_source, tag_limit_version, load_day, source, model_type, day,
         string_split(unnest(string_split(replace(raw_tag, '#', ''), ',')), ':') AS parts
  FROM plain WHERE raw_source = 'unicom_proxy'
),
plain_items AS (
  SELECT key, map_source, tag_limit_version, load_day, source, model_type, day,
         trim(replace(parts[1], '"', '')) AS tag,
         CASE WHEN len(parts) < 2 THEN 1 ELSE TRY_CAST(round(TRY_CAST(parts[2] AS DOUBLE)) AS INTEGER) END AS times,
         CASE WHEN len(parts) < 3 THEN 1 ELSE TRY_CAST(round(TRY_CAST(parts[3] AS DOUBLE)) AS INTEGER) END AS merge_times
  FROM plain_pieces
  UNION ALL
  SELECT key, map_source, tag_limit_version, load_day, source, model_type, day,
         trim(replace(parts[1], '"', '')) AS tag,
         CASE WHEN len(parts) < 2 THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(parts[2] AS DOUBLE)) AS INTEGER) END,
         CASE WHEN len(parts) < 2 THEN 1 ELSE TRY_CAST(trunc(TRY_CAST(parts[2] AS DOUBLE)) AS INTEGER) END
  FROM proxy_pieces
)"""

# Line and JSON feeds: id and tag list per dialect, then items.
PACKED_ITEMS_CTE = """
packed AS (
  SELECT source, load_day, model_type, day,
         CASE WHEN source IN ('hebei_mobile', 'sichuan_mobile')
              THEN string_split(CASE WHEN json_valid(data) THEN json_extract_string(data, '$.data') END, '|')
              ELSE string_split(data, '|') END AS f
  FROM packed_feed WHERE {scope}
),
packed_rows AS (
  SELECT lower(trim(CASE WHEN source = 'sichuan_mobile' THEN f[4] ELSE f[1] END)) AS key,
         CASE WHEN source = 'hebei_mobile' THEN split_part(f[2], '#', 1)
              WHEN source = 'sichuan_mobile' THEN f[3] || ':1'
              WHEN source = 'guangdong_mobile' AND strpos(f[2], '#') > 0
              THEN trim(split_part(f[2], '#', 1)) || ':' || trim(substr(f[2], strpos(f[2], '#') + 1))
         END AS tag_list,
         source, load_day, model_type, day
  FROM packed WHERE source IN ('guangdong_mobile', 'hebei_mobile', 'sichuan_mobile')
),
packed_pieces AS (
  SELECT key, source AS map_source, '' AS tag_limit_version, load_day, source, model_type, day,
         string_split(unnest(string_split(tag_list, ',')), ':') AS parts
  FROM packed_rows
),
packed_items AS (
  SELECT key, map_source, tag_limit_version, load_day, source, model_type, day,
         trim(replace(parts[1], '"', '')) AS tag,
         CASE WHEN len(parts) < 2 THEN 1 ELSE TRY_CAST(round(TRY_CAST(parts[2] AS DOUBLE)) AS INTEGER) END AS times,
         CASE WHEN len(parts) < 3 THEN 1 ELSE TRY_CAST(round(TRY_CAST(parts[3] AS DOUBLE)) AS INTEGER) END AS merge_times
  FROM packed_pieces
)"""

# Telecom feeds: one visit per delivered tag.
UNSCORED_ITEMS_CTE = """
unscored_items AS (
  SELECT lower(trim(id)) AS key, 'telecom' AS map_source, '' AS tag_limit_version,
         load_day, source, model_type, day, trim(tag) AS tag, 1 AS times, 1 AS merge_times
  FROM unscored_feed WHERE {scope} AND tag IS NOT NULL AND source IN ('telecom', 'telecom_timewindow')
)"""

# Items to hits: join on key, mapping source and id type; shape the result row.
HITS_SELECT = """
SELECT i.key AS id, i.tag, i.times, i.merge_times,
       CASE WHEN i.model_type = 'idfa' THEN '' ELSE m.value_md5_14 END AS ieid,
       CASE WHEN i.model_type = 'idfa' THEN m.value_md5_14 ELSE '' END AS ifid,
       m.pid, i.tag_limit_version, m.value_md5_15 AS ieid15, m.plat, m.pid_ltm, m.province_cn, m.carrier,
       '2024-03-16 02:00:00' AS incr_time, i.load_day, i.source, i.model_type, i.day
FROM {items} i JOIN snap m
  ON m.id = i.key AND m.source = i.map_source
 AND m.id_type = CASE WHEN i.model_type = 'idfa' THEN 'idfa' ELSE 'imei' END
WHERE i.tag IS NOT NULL"""


def _plain_hits(scope: str) -> str:
    return ("WITH " + SNAPSHOT_CTE + "," + PLAIN_ITEMS_CTE.format(scope=scope)
            + HITS_SELECT.format(items="plain_items"))


def _packed_hits(scope: str) -> str:
    return ("WITH " + SNAPSHOT_CTE + "," + PACKED_ITEMS_CTE.format(scope=scope)
            + HITS_SELECT.format(items="packed_items"))


def _unscored_hits(scope: str) -> str:
    return ("WITH " + SNAPSHOT_CTE + "," + UNSCORED_ITEMS_CTE.format(scope=scope)
            + HITS_SELECT.format(items="unscored_items"))


# Tag hits of unicom's plain feed, load day 2024-03-15.
DEVICE_TAGS_PLAIN_SQL = _plain_hits("load_day = '20240315' AND source = 'unicom'")
# Tag hits of hebei_mobile's JSON feed, load day 2024-03-15.
DEVICE_TAGS_PACKED_SQL = _packed_hits("load_day = '20240315' AND source = 'hebei_mobile'")
# Tag hits of telecom's unscored feed, load day 2024-03-15.
DEVICE_TAGS_UNSCORED_SQL = _unscored_hits("load_day = '20240315' AND source = 'telecom'")

# Tag hits of all plain, packed and unscored feeds over every load day: the
# input of the billing and usage reports, which then filter by source and days.
ALL_NON_SCORED_HITS_CTE = (
    SNAPSHOT_CTE + "," + PLAIN_ITEMS_CTE.format(scope="TRUE") + ","
    + PACKED_ITEMS_CTE.format(scope="TRUE") + "," + UNSCORED_ITEMS_CTE.format(scope="TRUE") + """,
all_items AS (
  SELECT * FROM plain_items UNION ALL SELECT * FROM packed_items UNION ALL SELECT * FROM unscored_items
),
hits AS (""" + HITS_SELECT.format(items="all_items") + "\n)")
