"""Landing rules: which source a delivered file belongs to, its data day, and how its lines become raw rows.

Rules are rows of a small table kept by hand (one per kind of file), so a new carrier needs a new row, not new code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from .. import profiles as P
from ..functions.dates import day_text, parse_day, utc_day_text
from .manifest import file_name, parent_dir, path_source

RAW_COLUMNS = ["id", "tag", "tag_limit_version", "score", "data"]

_CLAIM = ("struct<rule_id:bigint,source:string,model_type:string,scan_mode:string,load_day:string,data_day:string,"
          "day:string,tag_limit_version:string,has_version:boolean,skip_lines:int,line_rule:string,fields:string,"
          "dictionary:string>")


def rule_regex(pattern: str) -> str:
    """A rule's whole-path regular expression, with groups y, m, d (load day) and data.

    ``{load_day}`` stands for yyyyMMdd, ``{load_date}`` for yyyy-MM-dd, ``{load_day_time1}`` and ``{load_day_time2}``
    for the load day and six digits with and without '-' between them, ``{data_day}`` for any eight digits.  A
    pattern that names the load day several times only fits paths that repeat the same day.
    """
    seen = []

    def fill(match: re.Match) -> str:
        name = match[1]
        if name == "data_day":
            return r"(?<data>\d{8})"
        y, m, d = (r"\k<y>", r"\k<m>", r"\k<d>") if seen else (r"(?<y>\d{4})", r"(?<m>\d\d)", r"(?<d>\d\d)")
        seen.append(name)
        dash = "-" if name == "load_date" else ""
        return f"{y}{dash}{m}{dash}{d}" + {"load_day_time1": r"-\d{6}", "load_day_time2": r"\d{6}"}.get(name, "")

    return r"\A(?:" + re.sub(r"\{(load_day|load_date|load_day_time1|load_day_time2|data_day)\}", fill, pattern) + r")\z"


def _claim(rule: Row, path: Column, modified: Column) -> Column:
    """The rule's labels for a path, or NULL if the rule doesn't claim it."""
    regex = rule_regex(rule["path_pattern"])
    load_day = F.regexp_replace(path, regex, "${y}${m}${d}")
    has_day = "{data_day}" in rule["path_pattern"]
    data_day = F.regexp_replace(path, regex, "${data}") if has_day else load_day
    fits = path.rlike(regex) & parse_day(load_day).isNotNull()
    if rule["scan_mode"] == "nld":
        fits = fits & (utc_day_text(modified) == load_day)
    token = rule["version_token"]
    stem = F.regexp_replace(file_name(path), r"\.[^.]*$", "")
    version = F.get(F.split(stem, "_", -1), token - 1) if token else F.lit(None).cast("string")
    dictionary = F.lit(rule["dictionary_name"]).cast("string")
    values = {
        "rule_id": F.lit(rule["rule_id"]), "source": F.lit(rule["source"]), "model_type": F.lit(rule["model_type"]),
        "scan_mode": F.lit(rule["scan_mode"]), "load_day": load_day, "data_day": data_day,
        "day": day_text(F.date_add(parse_day(data_day), rule["day_shift"])), "tag_limit_version": version,
        "has_version": F.lit(bool(token)), "skip_lines": F.lit(rule["skip_lines"]),
        "line_rule": F.lit(rule["line_rule"]), "fields": F.lit(rule["fields"]),
        "dictionary": F.lower(F.replace(dictionary, F.lit("{data_day}"), data_day)),
    }
    return F.when(fits, F.struct(*[v.alias(k) for k, v in values.items()]).cast(_CLAIM))


def claimed_files(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows with a ``path`` and time ``modified``, once per rule that claims the path, with the rule's labels.

    Mode ``norm`` and ``dt`` take the load day from the path; ``nld`` also wants the file modified on that day.  The
    data day is the one in the path, or else the load day, moved by the rule's ``day_shift``; it is NULL when the
    digits are no date.  Rules are read to build the expression: rows need no join, so no shuffle.
    """
    claims = [_claim(r, F.col("path"), F.col("modified")) for r in rules.orderBy("rule_id").collect()]
    found = F.array_compact(F.array(*claims, F.lit(None).cast(_CLAIM)))
    return files.select("*", F.explode(found).alias("_claim")).select(*files.columns, "_claim.*")


def listed_files(manifest: DataFrame) -> DataFrame:
    """One row per path: last size and modification, first listing, and whether it has settled.

    A file has settled when it isn't empty and hasn't grown since its first listing.
    """
    first, last = F.min_by("size", "listed_at"), F.max_by("size", "listed_at")
    return manifest.groupBy("path").agg(
        last.alias("size"), F.max_by("modified", "listed_at").alias("modified"),
        F.min("listed_at").alias("first_listed"), F.max("listed_at").alias("listed_at"),
        ((last > 0) & (last <= first)).alias("settled"))


def pair_files(claimed: DataFrame, files: DataFrame) -> DataFrame:
    """Claimed files whose rule names a dictionary, with the dictionary file of the same source and data day.

    Names are compared without case.  Of several dictionaries the one in the file's own folder counts, then the one
    with the smallest path.  Files without a dictionary are left out: they wait for it.
    """
    results = claimed.where("dictionary IS NOT NULL").withColumn("_area", path_source(F.col("path")))
    found = files.select(F.col("path").alias("_path"), F.col("first_listed").alias("_listed"),
                         path_source(F.col("path")).alias("_area"), F.lower(file_name(F.col("path"))).alias("dictionary"))
    elsewhere = parent_dir(F.col("path")) != parent_dir(F.col("_path"))
    best = (results.join(found, ["_area", "dictionary"]).groupBy("path", "rule_id")
            .agg(F.min(F.struct(elsewhere.alias("elsewhere"), "_path", "_listed")).alias("_d")))
    return results.join(best, ["path", "rule_id"]).select(
        *claimed.columns, F.col("_d._path").alias("dictionary_path"), F.col("_d._listed").alias("dictionary_listed"))


def ready_files(manifest: DataFrame, rules: DataFrame) -> DataFrame:
    """Settled, claimed files that can be handed over, with ``ready_at``.

    A file that needs a dictionary is ready once both are there, however late the dictionary comes.
    """
    files = listed_files(manifest).where("settled")
    claimed = claimed_files(files, rules)
    alone = claimed.where("dictionary IS NULL").withColumn("ready_at", F.col("first_listed"))
    pairs = pair_files(claimed, files).withColumn("ready_at", F.greatest("first_listed", "dictionary_listed"))
    return alone.unionByName(pairs.drop("dictionary_listed"), allowMissingColumns=True)


def file_batches(ready: DataFrame) -> DataFrame:
    """One hand-over batch per source, model and load day: sorted paths, their dictionaries, count and bytes."""
    return ready.groupBy("source", "model_type", "load_day").agg(
        F.sort_array(F.collect_set("path")).alias("paths"),
        F.sort_array(F.collect_set("dictionary_path")).alias("dictionary_paths"),
        F.count_distinct("path").alias("n_files"), F.sum("size").alias("bytes"))


def read_lines(spark, paths: list[str]) -> DataFrame:
    """Lines of delivered text files: (path, line_no, line, modified), line_no from 1 in each file.

    A large file is read in blocks by several tasks.  Lines are numbered inside their block, then the number of
    lines in earlier blocks is added, so no task orders a whole file.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("modified"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"))
    blocks = lines.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n")).selectExpr(
        "path", "_block", "coalesce(sum(_n) OVER (PARTITION BY path ORDER BY _block "
                          "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _before")
    numbered = lines.selectExpr("*", "row_number() OVER (PARTITION BY path, _block ORDER BY _at) AS _in_block")
    return numbered.join(blocks, ["path", "_block"]).select(
        "path", (F.col("_before") + F.col("_in_block")).alias("line_no"), "line", "modified")


def raw_rows(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Raw feed rows of delivered lines, one per line and rule that claims its file.

    Header lines and NULL lines are dropped.  ``line_rule`` first changes the line: ``colons`` turns commas into
    colons, ``pair`` turns ``a,b,...`` into ``a|b``, ``fold`` turns ``a|b|c`` into ``a|b:c`` and ``json`` takes the
    text of the field data without quotes (lines without it are dropped).  The '|'-separated fields then fill the
    columns that the rule names; ``data`` takes the whole line.
    """
    # Rules are tried once per file; there are far fewer files than lines.
    claims = claimed_files(lines.select("path", "modified").distinct(), rules).withColumnRenamed("path", "_path").drop("modified")
    claimed = lines.where("line IS NOT NULL").join(claims, F.col("path") == F.col("_path")).where(
        F.col("line_no") > F.col("skip_lines"))
    line, rule = F.col("line"), F.col("line_rule")

    def field(sep: str, n: int) -> Column:
        return F.coalesce(F.get(F.split(line, sep, -1), n), F.lit(""))

    changed = (F.when(rule == "colons", F.translate(line, ",", ":"))
               .when(rule == "pair", F.concat_ws("|", field(",", 0), field(",", 1)))
               .when(rule == "fold", F.concat(field(r"\|", 0), F.lit("|"), field(r"\|", 1), F.lit(":"), field(r"\|", 2)))
               .when(rule == "json", F.replace(F.get_json_object(line, "$.data"), F.lit('"'), F.lit("")))
               .otherwise(line))
    rows = claimed.withColumn("_line", changed).where("_line IS NOT NULL")

    def column(name: str) -> Column:
        at = F.array_position(F.split("fields", r"\|", -1), name).cast("int")
        return F.when(at > 0, F.get(F.split("_line", r"\|", -1), at - 1))

    values = {c: column(c) for c in RAW_COLUMNS}
    values["data"] = F.when(F.col("fields") == "data", F.col("_line"))
    values["tag_limit_version"] = F.when(F.col("has_version"), F.col("tag_limit_version")).otherwise(
        values["tag_limit_version"])
    return rows.select("path", F.col("line_no").cast("bigint").alias("line_no"), "rule_id",
                       *[v.alias(k) for k, v in values.items()], "load_day", "source", "model_type", "day")


def dictionary_rows(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """(tag, tag_new) of delivered tag dictionaries, under the partition of the result files that they belong to.

    A dictionary's lines hold a code and its tag.  One that belongs to no result file is left out.
    """
    files = lines.select("path", "modified").distinct()
    paired = pair_files(claimed_files(files, rules), files.withColumn("first_listed", F.col("modified")))
    owners = paired.select(F.col("dictionary_path").alias("_path"), "load_day", "source", "model_type", "day").distinct()
    fields = F.split("line", r"\|", -1)
    return lines.join(owners, F.col("path") == F.col("_path")).where(F.size(fields) > 1).select(
        "path", fields[1].alias("tag"), fields[0].alias("tag_new"), "load_day", "source", "model_type", "day")


def raw_table(source: Column, model_type: Column) -> Column:
    """Name of the raw table that a source's rows belong to."""
    table = F.lit(None).cast("string")
    for layout, name in P.LAYOUT_TABLES.items():
        table = F.when(source.isin(P.sources_of(layout)), name).otherwise(table)
    return F.when(model_type == "statistics", P.LAYOUT_TABLES[P.STAT]).otherwise(table)
