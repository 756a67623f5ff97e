"""Licences of files in a tree: by their own notices, else from the nearest directory above.

Overlapping windows of a file's words, across line breaks and comment signs, are compared
with standard headers, whole licences and notices by the runs of three words they share.
The passage that shares most decides. Where there is none, lines that may state a licence
are compared with known notices by the cosine of their TF-IDF weights, and the most
similar line decides, if that is similar enough. A licence file also speaks for its
directory: files without a notice inherit from the nearest directory above them that has one.

Equal lines are compared once, however many files hold them, and directories are
resolved once for all their files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import written
from tidemark.llm.licence_texts import NOTICES, PASSAGES

_CUE = r"(?i)licen[cs]e|public domain|permission is hereby"
#: Every known passage has one of these words, so other files need no comparison.
_PASSAGE_CUE = r"(?i)licen[cs]e|permission|redistribut|public\W+domain|cc0|creative"
#: Passages with fewer runs of words than this must occur whole.
_SHORT = 12
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def _terms(line: str) -> Column:
    """Distinct lower-case words and numbers of a line with their counts."""
    words = F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda w: w != "")
    return F.transform(F.array_distinct(words), lambda w: F.struct(w.alias("term"), F.size(F.filter(words, lambda x: x == w)).alias("n")))


def _weights(lines: DataFrame, idf: DataFrame) -> DataFrame:
    """(line, term, weight) with weights of unit length per line; terms that `idf` lacks are rarest."""
    rows = lines.select("line", F.explode(_terms("line")).alias("t")).select("line", "t.*").join(idf, "term", "left")
    weight = (1 + F.log("n")) * F.coalesce("idf", F.lit(20.0))
    sums = rows.withColumn("raw", weight)
    norms = sums.groupBy("line").agg(F.sqrt(F.sum(F.col("raw") ** 2)).alias("norm"))
    return sums.join(norms, "line").select("line", "term", (F.col("raw") / F.col("norm")).alias("weight"))


def _known(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(name, line) for name, lines in NOTICES.items() for line in lines], "licence string, line string")


def line_licences(lines: DataFrame, least: float = 0.7) -> DataFrame:
    """(line, licence, similarity) for (line, files) whose best notice reaches `least`; ties go to the first name."""
    notices = _known(lines.sparkSession)
    counted = lines.unionByName(notices.select("line", F.lit(1).cast("long").alias("files")))
    total = counted.agg(F.sum("files").alias("total"))
    documents = counted.select("files", F.explode(_terms("line")).alias("t")).groupBy(F.col("t.term").alias("term")).agg(F.sum("files").alias("df"))
    idf = written(documents.join(total).select("term", (F.log((1 + F.col("total")) / (1 + F.col("df"))) + 1).alias("idf")), "licence-terms")
    known = _weights(notices.select("line"), idf).join(notices, "line").select(
        F.col("line").alias("notice"), "licence", "term", F.col("weight").alias("other"))
    products = _weights(lines.select("line"), idf).join(known, "term").groupBy("line", "licence", "notice").agg(
        F.sum(F.col("weight") * F.col("other")).alias("similarity"))
    best = F.min(F.struct((-F.round("similarity", 9)).alias("far"), "licence")).alias("best")
    return products.filter(F.col("similarity") >= least).groupBy("line").agg(best).select("line", "best.licence", (-F.col("best.far")).alias("similarity"))


def _plain(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def _passages(spark: SparkSession) -> DataFrame:
    """(passage, licence, total, gram): the distinct runs of three words of each known passage and their number."""
    texts = [(name, text) for known in (PASSAGES, NOTICES) for name, own in known.items() for text in own]
    rows = []
    for number, (name, text) in enumerate(texts):
        words = _plain(re.sub("^(Licensed|Released) ", "", text)).split()
        grams = {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}
        rows += [(number, name, len(grams), gram) for gram in sorted(grams)]
    return spark.createDataFrame(rows, "passage int, licence string, total int, gram string")


def passage_licences(files: DataFrame, least: float = 0.75) -> DataFrame:
    """(path, licence, similarity, shared) for each known passage that a window of a file's words holds to `least` or more.

    A passage of n runs of words is sought in windows of 2n that begin every n, so one of them has all of it.
    """
    words = F.regexp_replace(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "), r"\blicence", "license")
    grams = F.regexp_extract_all(words, F.lit("(?<![^ ])(?=([^ ]+ [^ ]+ [^ ]+))"), F.lit(1))
    hits = files.select("path", F.posexplode(grams).alias("at", "gram")).join(F.broadcast(_passages(files.sparkSession)), "gram")
    window = F.floor(F.col("at") / F.col("total"))
    shared = hits.select("path", "passage", "licence", "total", "gram", F.explode(F.array(window, window - 1)).alias("window")).groupBy(
        "path", "passage", "licence", "total", "window").agg(F.size(F.collect_set("gram")).alias("shared"))
    similarity = F.col("shared") / F.col("total")
    return shared.filter(similarity >= F.when(F.col("total") < _SHORT, 1.0).otherwise(least)).select(
        "path", "licence", similarity.alias("similarity"), "shared")


def scan_licences(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """(path, licence, similarity, found_in) for every row of `files`.

    found_in is the file itself, or the licence file it inherits from; all three are
    null where neither says anything. Whole texts are read. Of several licence files in
    a directory the most similar one counts, then the first path. Files named as licences
    are compared with known passages whatever words they have. Null paths cannot
    inherit; rows that repeat a path are judged together.
    """
    own = files.select(F.col(path).alias("path"), F.col(text).alias("text"))
    stated = own.filter(F.col("text").rlike(_CUE)).select(
        "path", F.explode(F.array_distinct(F.filter(F.split("text", r"\R"), lambda x: x.rlike(_CUE)))).alias("line"))
    stated = written(stated, "licence-lines")
    known = line_licences(stated.groupBy("line").agg(F.count("*").alias("files")))
    passages = passage_licences(own.filter(F.col("path").isNotNull() & (F.col("text").rlike(_PASSAGE_CUE) | F.col("path").rlike(_LICENCE_FILE))))
    both = passages.unionByName(stated.join(known, "line").select("path", "licence", "similarity", F.lit(0).alias("shared")))
    best = F.min(F.struct((-F.col("shared")).alias("less"), (-F.col("similarity")).alias("far"), "licence")).alias("best")
    found = written(both.groupBy("path").agg(best).select("path", "best.licence", (-F.col("best.far")).alias("similarity")), "file-licences")

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    speaking = found.filter(F.col("path").rlike(_LICENCE_FILE)).withColumn("above", folder).groupBy("above").agg(
        F.min(F.struct((-F.col("similarity")).alias("far"), "path", "licence")).alias("from_above"))
    folders = own.select(folder.alias("folder")).filter("folder is not null").distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(steps, 1, i), "/").alias("above")))
    nearest = folders.select("folder", F.inline(F.array_distinct(above))).join(speaking, "above").groupBy("folder").agg(
        F.max_by("from_above", "depth").alias("from_above"))
    rows = own.select("path", folder.alias("folder")).join(found, "path", "left").join(nearest, "folder", "left")
    return rows.select(
        F.col("path").alias(path), F.coalesce("licence", "from_above.licence").alias("licence"),
        F.coalesce("similarity", -F.col("from_above.far")).alias("similarity"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from_above.path")).alias("found_in"))
