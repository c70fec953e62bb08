"""Removes lines that many documents share, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends, with A-Z in lower case and all other characters as they are."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                      text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """docs with the shared lines gone from the text, and with n_lines (before) and n_dropped.

    Lines are compared by key (see line_key). A key of at least min_chars characters that occurs in at least
    min_docs documents loses all its lines except those in the largest doc_id that holds it. The other lines
    keep their order.

    A null or empty text is one empty line. Rows with the same doc_id count as one document. A row with no
    doc_id counts for no line and keeps its whole text. An existing n_lines or n_dropped column is replaced.

    Keys are compared by a 128-bit hash, so that whole lines are never shuffled. Counting is by (key, document)
    before it is by key, and the join on the key can be split, so that a line of very many documents does not
    end up in one task.
    """
    body = docs.drop("n_lines", "n_dropped")
    held = (body.filter(F.col(doc_id).isNotNull())
            .select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(_lines(text)).alias("at", "line"))
            .filter(F.char_length("line") >= min_chars)
            .select("doc", "version", "at", line_key(F.col("line")).alias("key"))
            .filter(F.char_length("key") >= min_chars)
            .select("doc", "version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    held = stored(held, "lines")
    shared = (held.groupBy("h1", "h2").agg(F.count_distinct("doc").alias("n_docs"), F.max("doc").alias("keeper"))
              .filter(F.col("n_docs") >= min_docs).drop("n_docs"))
    shared = stored(shared, "shared-lines")  # an input of its own: only then can Spark split a hot key of the join
    dropped = (held.join(shared, ["h1", "h2"]).filter(F.col("doc") < F.col("keeper"))
               .groupBy("doc", "version").agg(F.collect_set("at").alias("gone")))
    own = {c: f"_{i}" for i, c in enumerate(body.columns)}  # no column of docs can clash with those of the join
    rows = body.select(*(F.col(c).alias(a) for c, a in own.items()), F.xxhash64(text).alias("version"))
    joined = rows.join(dropped, (rows[own[doc_id]] == dropped["doc"]) & (rows["version"] == dropped["version"]), "left")
    lines = _lines(own[text])
    kept_at = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    join_kept = lambda split: F.array_join(F.transform(kept_at, lambda i: F.get(split, i)), "\n")
    kept = F.transform(F.array(lines), join_kept)[0]  # the text is split once, not for every line
    result = {text: F.when(F.col("gone").isNull(), F.coalesce(F.col(own[text]), F.lit(""))).otherwise(kept)}
    return joined.select(*(result.get(c, F.col(a)).alias(c) for c, a in own.items()),
                         F.size(lines).cast("long").alias("n_lines"),
                         F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"))


#: The same result in DuckDB's SQL over a view named documents.
SHARED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (
    SELECT k.*, s.key IS NOT NULL AND k.doc_id < s.keeper AS gone FROM keyed k LEFT JOIN shared s USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def shared_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many lines it had, how many went, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
