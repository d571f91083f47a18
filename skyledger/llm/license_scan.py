"""Licences of files: template matching by TF-IDF cosine, then inheritance.

Every run of words of a file that is as long as a template (the whole file if it is
shorter) is compared with that template as a sparse TF-IDF vector; the rarer the
corpus uses a word, the heavier it weighs.  Line breaks and punctuation do not
matter, so wrapped headers, licence files and one-line references are all found.

All runs are covered, but few are computed.  A run can only reach the threshold if
it holds one of the template's anchors: without those, the terms left over have too
small a norm together.  Files without any anchor are skipped, and elsewhere only the
words near anchors are read.  The cosines of neighbouring runs differ by one word
that enters and one that leaves, so running sums give them all.

A full notice or licence text outranks a one-line reference, which other licences'
texts may quote; then the highest score wins, then the smaller template name.

A file without a licence of its own inherits from the nearest directory above it
that holds a licence file (LICENSE, LICENCE, COPYING or NOTICE, with any ending).
Directories, not files, walk up the tree; files then join their own directory.

A null path counts as the root directory, a null text as empty.  Every row gets its
own result, also if rows share a file_id (null included) or a path.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.decontamination import rarity, words
from skyledger.llm.license_templates import standard_templates
from skyledger.llm.tables import stored

TEMPLATES = standard_templates()
WORD = r"[a-z0-9]+"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
#: Templates of so many words are full notices or licence texts.
FULL = 40
#: Share of a template's squared norm, in its most used words, that a file is not searched for.
COMMON = 0.1
#: Sums are kept in whole units of 1 / UNIT, so that they do not depend on their order.
UNIT = 1e9


class Templates:
    """The templates as unit TF-IDF vectors; all of it a small constant."""

    def __init__(self, texts: list[tuple[str, Counter]], used: dict[str, int], threshold: float):
        """``used`` has the number of times the corpus uses each template word."""
        most = max(used.values(), default=0)
        self.unseen = math.log(1 + most) + 0.1
        self.idf = {w: math.log((1 + most) / (1 + n)) + 0.1 for w, n in used.items()}
        self.weights, self.telling, self.kinds = [], [], []
        for k, (name, terms) in enumerate(texts):
            raw = {w: (1 + math.log(n)) * self.idf[w] for w, n in terms.items()}
            norm = math.sqrt(sum(x * x for x in raw.values()))
            self.weights += [(k, w, x / norm) for w, x in raw.items()]
            anchors, left = [], 1.0
            for w in sorted(raw, key=lambda w: (used[w], -raw[w], w)):
                if left >= threshold**2:
                    anchors.append(w)
                elif left <= COMMON:
                    break
                share = (raw[w] / norm) ** 2
                self.telling.append((k, w, share))
                left -= share
            self.kinds.append((k, name, terms.total(), anchors, threshold**2 - left - 1e-9))
        self.anchors = sorted({w for kind in self.kinds for w in kind[3]})


def candidates(texts: DataFrame, model: Templates) -> DataFrame:
    """(row, w, template, license, size, anchors): each text's words with every template
    whose words it holds enough of to reach the threshold."""
    spark = texts.sparkSession
    telling = spark.createDataFrame(model.telling, "template int, term string, share double")
    kinds = spark.createDataFrame(model.kinds, "template int, license string, size int, anchors array<string>, least double")
    held = texts.select("row", F.explode(F.array_distinct(words(F.col("text")))).alias("term")).join(F.broadcast(telling), "term")
    likely = held.groupBy("row", "template").agg(F.sum("share").alias("share")).join(F.broadcast(kinds), "template").where("share >= least")
    per_row = likely.groupBy("row").agg(F.collect_list(F.struct("template", "license", "size", "anchors")).alias("kinds"))
    return texts.join(per_row, "row").select("row", words(F.col("text")).alias("w"), F.explode("kinds").alias("kind")).select("row", "w", "kind.*")


def near_anchors(found: DataFrame) -> DataFrame:
    """(row, template, license, size, last, pos, term): the words of ``candidates`` that
    share a run with an anchor.  ``last`` is where the last run starts."""
    around = F.transform(
        F.filter(F.transform("w", lambda x, i: F.when(F.array_contains("anchors", x), F.floor(i / F.col("size")))), lambda b: b.isNotNull()),
        lambda b: F.array(b - 1, b, b + 1),
    )
    block = F.explode(F.array_distinct(F.flatten(around))).alias("block")
    keys = ["row", "template", "license", "size", F.greatest(F.size("w") - F.col("size"), F.lit(0)).alias("last")]
    first = (F.col("block") * F.col("size")).cast("int")
    return (
        found.repartition("row").select(*keys, "w", block).where((first >= 0) & (first < F.size("w")))
        .select("row", "template", "license", "size", "last", first.alias("first"), F.posexplode(F.slice("w", first + 1, F.col("size"))).alias("i", "term"))
        .select("row", "template", "license", "size", "last", (F.col("first") + F.col("i")).alias("pos"), "term")
    )


def run_scores(near: DataFrame, model: Templates) -> DataFrame:
    """(row, license, size, score): the cosine of every run with its template."""
    spark = near.sparkSession
    weights = spark.createDataFrame(model.weights, "template int, term string, weight double")
    idf = spark.createDataFrame(list(model.idf.items()), "term string, idf double")
    enters = F.struct(F.greatest(F.col("pos") - F.col("size") + 1, F.lit(0)).alias("start"), F.lit(1).alias("change"))
    leaves = F.struct((F.col("pos") + 1).alias("start"), F.lit(-1).alias("change"))
    changes = (
        near.join(F.broadcast(idf), "term", "left").join(F.broadcast(weights), ["template", "term"], "left")
        .select("row", "template", "license", "size", "last", "term", F.coalesce("idf", F.lit(model.unseen)).alias("idf"), F.coalesce("weight", F.lit(0.0)).alias("weight"),
                F.explode(F.array(enters, leaves)).alias("e"))
        .select("*", "e.start", "e.change").where("start <= last")
    )
    so_far = Window.partitionBy("row", "template", "term").orderBy("start", F.col("change").desc()).rowsBetween(Window.unboundedPreceding, 0)
    counted = changes.withColumn("n", F.sum("change").over(so_far))

    def step(value) -> Column:
        """How much ``value`` of the term's count changes, in whole units."""
        units = lambda n: F.round(value(F.when(n > 0, 1 + F.log(n)).otherwise(0.0) * F.col("idf")) * UNIT).cast("long")
        return F.sum(units(F.col("n")) - units(F.col("n") - F.col("change")))

    steps = counted.groupBy("row", "template", "license", "size", "start").agg(step(lambda x: x * F.col("weight")).alias("dot"), step(lambda x: x * x).alias("square"))
    runs = Window.partitionBy("row", "template").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    sums = steps.select("row", "license", "size", F.sum("dot").over(runs).alias("dot"), F.sum("square").over(runs).alias("square"))
    return sums.where("square > 0").select("row", "license", "size", F.round(F.col("dot") / F.sqrt(F.col("square") * UNIT), 6).alias("score"))


def license_scan(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """One row per file of ``files`` (file_id, path, text): file_id, path, license (null
    if none applies), score, origin (``own``, ``inherited`` or null), inherited_from."""
    texts = [(name, Counter(re.findall(WORD, text.lower()))) for name, group in templates.items() for text in group]
    vocabulary = files.sparkSession.createDataFrame([(w,) for w in sorted({w for _, terms in texts for w in terms})], "word string")
    model = Templates(texts, dict(rarity(files, vocabulary).collect()), threshold)
    # Rows are numbered once and stored; only texts with an anchor are needed again.
    anchored = F.arrays_overlap(words(F.col("text")), F.lit(model.anchors))
    files = stored(
        files.select(F.monotonically_increasing_id().alias("row"), "file_id", F.coalesce("path", F.lit("")).alias("path"), F.when(anchored, F.col("text")).alias("text")),
        "license-files",
    )
    scores = run_scores(near_anchors(candidates(files.where("text is not null"), model)), model)
    best = F.min(F.struct((F.col("size") < FULL).alias("short"), (-F.col("score")).alias("s"), F.col("license").alias("l"))).alias("best")
    found = scores.where(F.col("score") >= threshold).groupBy("row").agg(best).select("row", F.col("best.l").alias("license"), (-F.col("best.s")).alias("score"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    placed = files.select("row", "file_id", "path", folder.alias("folder")).join(found, "row", "left")

    pick = F.min(F.struct((-F.col("score")).alias("s"), "license", "path")).alias("pick")
    holders = placed.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE)).groupBy(F.col("folder").alias("above")).agg(pick)
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    climbed = placed.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above")).join(holders, "above")
    nearest = Window.partitionBy("folder").orderBy(F.length("above").desc())
    inherited = climbed.withColumn("rank", F.row_number().over(nearest)).where("rank = 1").select(
        "folder", F.col("pick.license").alias("from_license"), F.col("pick.path").alias("from_path")
    )
    own = F.col("license").isNotNull()
    return placed.join(inherited, "folder", "left").select(
        "file_id", "path", F.coalesce("license", "from_license").alias("license"), "score",
        F.when(own, "own").when(F.col("from_license").isNotNull(), "inherited").alias("origin"),
        F.when(~own, F.col("from_path")).alias("inherited_from"),
    )
