"""Cohorts by recording name and the pairing of recordings across cohorts.

Labels are case-sensitive substrings of the recording name: an activity
token ('regular', 'injury', 'hand') and a capital side letter ('L', 'R').
A name can carry several of each and then sits in several cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelab.functions.names import activity_tokens, side_tokens


def select_activity(recordings: DataFrame) -> DataFrame:
    """(recording, activity) for each activity token in the name."""
    return recordings.select("recording", F.explode(activity_tokens("recording")).alias("activity"))


def select_side(recordings: DataFrame) -> DataFrame:
    """(recording, side) for each capital side letter in the name."""
    return recordings.select("recording", F.explode(side_tokens("recording")).alias("side"))


def recording_cohorts(recordings: DataFrame) -> DataFrame:
    """(recording, activity, side) for every activity and side token pair."""
    return (recordings
            .select("recording", F.explode(activity_tokens("recording")).alias("activity"))
            .select("recording", "activity", F.explode(side_tokens("recording")).alias("side")))


def cohort_ranks(cohorts: DataFrame) -> DataFrame:
    """Rank of each recording within its cohort, from 1, in binary name order.

    The window runs over the cohort table (one row per recording and
    cohort), not over samples.
    """
    w = Window.partitionBy("activity", "side").orderBy("recording")
    return cohorts.withColumn("rank", F.row_number().over(w).cast("long"))


def pair_recordings(cohorts: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Pair the i-th recording of cohort a with the i-th of cohort b.

    Recordings without a partner are dropped, so each comparison has as many
    pairs as its smaller cohort.
    """
    ranks = cohort_ranks(cohorts)
    a = ranks.select(F.col("activity").alias("a_activity"), F.col("side").alias("a_side"),
                     F.col("rank").alias("pair_no"), F.col("recording").alias("a_recording"))
    b = ranks.select(F.col("activity").alias("b_activity"), F.col("side").alias("b_side"),
                     F.col("rank").alias("pair_no"), F.col("recording").alias("b_recording"))
    comp = comparisons.select("comparison", "a_activity", "a_side", "b_activity", "b_side")
    return (comp.join(a, ["a_activity", "a_side"])
            .join(b, ["b_activity", "b_side", "pair_no"])
            .select("comparison", "pair_no", "a_recording", "b_recording"))


def cohort_counts(cohorts: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Recordings per cohort of each comparison and the pairs it can form."""
    sizes = cohorts.groupBy("activity", "side").agg(F.countDistinct("recording").alias("n"))
    a = sizes.select(F.col("activity").alias("a_activity"), F.col("side").alias("a_side"),
                     F.col("n").alias("a_recordings"))
    b = sizes.select(F.col("activity").alias("b_activity"), F.col("side").alias("b_side"),
                     F.col("n").alias("b_recordings"))
    out = (comparisons.join(a, ["a_activity", "a_side"], "left")
           .join(b, ["b_activity", "b_side"], "left"))
    ca = F.coalesce(F.col("a_recordings"), F.lit(0)).cast("long")
    cb = F.coalesce(F.col("b_recordings"), F.lit(0)).cast("long")
    return out.select("comparison", ca.alias("a_recordings"), cb.alias("b_recordings"),
                      F.least(ca, cb).alias("pairs"))


# SQL (DuckDB dialect) stating the cohorts and pairs over the trimmed samples;
# the tests compare the DataFrame functions with them.
def _with_recordings(trimmed_sql: str) -> str:
    return "WITH recs AS (SELECT DISTINCT recording FROM (" + trimmed_sql + "))\n"


def recording_cohorts_sql(trimmed_sql: str) -> str:
    return _with_recordings(trimmed_sql) + """
SELECT r.recording, a.activity, s.side
FROM recs r, (VALUES ('regular'), ('injury'), ('hand')) a(activity), (VALUES ('L'), ('R')) s(side)
WHERE contains(r.recording, a.activity) AND contains(r.recording, s.side)
"""


def pair_recordings_sql(trimmed_sql: str) -> str:
    return """
WITH coh AS (""" + recording_cohorts_sql(trimmed_sql) + """),
ranked AS (
  SELECT recording, activity, side,
         row_number() OVER (PARTITION BY activity, side ORDER BY recording) AS rk
  FROM coh
)
SELECT c.comparison, a.rk AS pair_no, a.recording AS a_recording, b.recording AS b_recording
FROM comparisons c
JOIN ranked a ON a.activity = c.a_activity AND a.side = c.a_side
JOIN ranked b ON b.activity = c.b_activity AND b.side = c.b_side AND b.rk = a.rk
"""


def cohort_counts_sql(trimmed_sql: str) -> str:
    return """
WITH coh AS (""" + recording_cohorts_sql(trimmed_sql) + """),
sizes AS (SELECT activity, side, count(DISTINCT recording) AS n FROM coh GROUP BY 1, 2)
SELECT c.comparison, coalesce(a.n, 0) AS a_recordings, coalesce(b.n, 0) AS b_recordings,
       least(coalesce(a.n, 0), coalesce(b.n, 0)) AS pairs
FROM comparisons c
LEFT JOIN sizes a ON a.activity = c.a_activity AND a.side = c.a_side
LEFT JOIN sizes b ON b.activity = c.b_activity AND b.side = c.b_side
"""


def activity_labels_sql(trimmed_sql: str) -> str:
    return _with_recordings(trimmed_sql) + """
SELECT r.recording, a.activity
FROM recs r, (VALUES ('regular'), ('injury'), ('hand')) a(activity)
WHERE contains(r.recording, a.activity)
"""


def side_labels_sql(trimmed_sql: str) -> str:
    return _with_recordings(trimmed_sql) + """
SELECT r.recording, s.side
FROM recs r, (VALUES ('L'), ('R')) s(side)
WHERE contains(r.recording, s.side)
"""


_NAME = "regexp_replace(regexp_extract({p}, '[^/]*$'), '\\.[^.]*$', '')"


def pairing_diff_sql(trimmed_sql: str) -> str:
    """The study team's pairs beside the name-order pairs of the same
    comparison and pair number."""
    return """
WITH byname AS (""" + pair_recordings_sql(trimmed_sql) + """),
team AS (
  SELECT pair_id, comparison, pair_no,
         """ + _NAME.format(p="a_file_path") + """ AS team_a,
         """ + _NAME.format(p="b_file_path") + """ AS team_b
  FROM recording_pairs
)
SELECT t.pair_id, t.comparison, t.pair_no, t.team_a, t.team_b,
       n.a_recording AS name_a, n.b_recording AS name_b,
       coalesce(t.team_a = n.a_recording AND t.team_b = n.b_recording, false) AS same_pair
FROM team t LEFT JOIN byname n ON n.comparison = t.comparison AND n.pair_no = t.pair_no
"""


def validate_given_pairs_sql(trimmed_sql: str) -> str:
    """Checks of the study team's pairs: known comparison, files present,
    distinct files and cohort membership of both sides."""
    return """
WITH coh AS (""" + recording_cohorts_sql(trimmed_sql) + """),
paths AS (SELECT file_path FROM recording_files UNION SELECT file_path FROM accel_samples),
checked AS (
  SELECT p.pair_id,
         c.comparison IS NOT NULL AS known_comparison,
         p.a_file_path IS NOT NULL AND p.a_file_path IN (SELECT file_path FROM paths) AS a_found,
         p.b_file_path IS NOT NULL AND p.b_file_path IN (SELECT file_path FROM paths) AS b_found,
         coalesce(p.a_file_path = p.b_file_path, false) AS same_file,
         coalesce(EXISTS (SELECT 1 FROM coh k
                          WHERE k.recording = """ + _NAME.format(p="p.a_file_path") + """
                            AND k.activity = c.a_activity AND k.side = c.a_side), false) AS a_in_cohort,
         coalesce(EXISTS (SELECT 1 FROM coh k
                          WHERE k.recording = """ + _NAME.format(p="p.b_file_path") + """
                            AND k.activity = c.b_activity AND k.side = c.b_side), false) AS b_in_cohort
  FROM recording_pairs p LEFT JOIN comparisons c ON c.comparison = p.comparison
)
SELECT *, known_comparison AND a_found AND b_found AND NOT same_file AND a_in_cohort AND b_in_cohort AS valid
FROM checked
"""
