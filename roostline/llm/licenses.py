"""Licences of source files, from their own notices or else from the licence file of the nearest folder.

Files are compared with a catalogue of licence texts and standard headers. Terms
are sequences of five words, weighted by how rare they are among all files. A
template's cosine with what a file has in common with it picks the candidates,
with a limit low enough that no file can be missed that holds the wanted share of a
template's sequences; that share then decides. Equal contents are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roostline.llm.scratch import stored

WORD = r"[\p{L}\p{Nd}]+"
TERM_WORDS = 5
HELD_SHARE = 0.9
#: What follows the tag on its line; the first part, glued to the colon, is no identifier.
TAG = r"(?i)SPDX-License-Identifier:([^\r\n]*)"
LICENCE_FILE = r"(?i)^(.*/)?(licen[sc]e|copying)([.-][^/]*)?$"


def words_of(text: str) -> Column:
    """The lower-cased words of a text, null for null. Store them before taking ``terms``, which look them up word by word."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)).alias("words")


def terms(width: Column | int) -> Column:
    """The distinct sequences of ``width`` of the stored ``words``, hashed; none if there are fewer words."""
    starts = F.when(F.size("words") >= width, F.sequence(F.lit(1), F.size("words") - width + 1))
    return F.array_distinct(F.transform(starts, lambda at: F.xxhash64(F.array_join(F.slice("words", at, width), " "))))


def template_terms(templates: DataFrame) -> DataFrame:
    """(template, width, size, term) of every different licence text with words; one to four words are one term."""
    kept = stored(templates.select("text").distinct().select(F.xxhash64("text").alias("template"), words_of("text")), "licenses")
    kept = kept.withColumn("width", F.least(F.lit(TERM_WORDS), F.size("words"))).where("width > 0").withColumn("terms", terms(F.col("width")))
    return kept.select("template", "width", F.size("terms").alias("size"), F.explode("terms").alias("term"))


def rarest_terms(weights: DataFrame) -> DataFrame:
    """(template, width, term): so many of each template's rarest terms that no file can hold the wanted share and none of them."""
    rank = F.row_number().over(Window.partitionBy("template").orderBy(F.desc("weight"), "term"))
    may_miss = F.floor(F.col("size") * (10 - round(HELD_SHARE * 10)) / 10)
    return weights.withColumn("rank", rank).where(F.col("rank") <= may_miss + 1).select("template", "width", "term")


def matched(contents: DataFrame, templates: DataFrame) -> DataFrame:
    """(digest, license_id): the templates of which a content holds at least ``HELD_SHARE`` of the terms.

    Licence texts have many sentences in common, so a content is only compared
    with the templates of which it holds one of the rarest terms.
    """
    named = templates.where("license_id is not null and text is not null").select("license_id", "text")
    wanted = stored(template_terms(named), "licenses")
    widths = [row.width for row in wanted.select("width").distinct().collect()]  # at most five numbers
    held = [contents.select("digest", F.lit(width).alias("width"), F.explode(terms(width)).alias("term")) for width in widths]
    if not held:
        return contents.select("digest", F.lit("").alias("license_id")).limit(0)
    found = held[0]
    for more in held[1:]:
        found = found.unionAll(more)
    found = stored(found.join(wanted.select("width", "term").distinct(), ["width", "term"], "left_semi"), "licenses")

    total = contents.count()
    files = found.groupBy("width", "term").agg(F.count(F.lit(1)).alias("files"))
    rarity = F.log((1 + F.lit(total)) / (1 + F.coalesce("files", F.lit(0)))) + 1
    weights = stored(wanted.join(files, ["width", "term"], "left").withColumn("weight", F.pow(rarity, F.lit(2))).drop("files"), "licenses")
    norms = weights.groupBy("template").agg(F.sum("weight").alias("norm"), F.min("weight").alias("low"), F.max("weight").alias("high"))
    least = HELD_SHARE * F.col("low") / (HELD_SHARE * F.col("low") + (1 - HELD_SHARE) * F.col("high"))
    pairs = found.join(rarest_terms(weights), ["width", "term"]).select("digest", "template").distinct()

    common = pairs.join(found, "digest").join(weights, ["template", "width", "term"]).groupBy("digest", "template").agg(
        F.sum("weight").alias("shared"), F.count(F.lit(1)).alias("held"), F.first("size").alias("size")
    )
    cosine = F.sqrt(F.col("shared") / F.col("norm"))
    candidates = common.join(norms.select("template", "norm", least.alias("least")), "template").where(cosine >= F.sqrt("least") - 1e-9)
    chosen = candidates.where(F.col("held") * 10 >= F.col("size") * round(HELD_SHARE * 10)).select("digest", "template")
    return chosen.join(named.select(F.xxhash64("text").alias("template"), "license_id").distinct(), "template").select("digest", "license_id")


def tagged(contents: DataFrame, templates: DataFrame) -> DataFrame:
    """(digest, license_id): the catalogue's licences that a content names in an SPDX tag, whatever the case."""
    rest = F.transform(F.regexp_extract_all("content", F.lit(TAG), F.lit(1)), lambda line: F.slice(F.split(F.concat(F.lit("-"), line), r"[\s()]+"), 2, 1 << 30))
    named = contents.select("digest", F.explode(F.array_distinct(F.flatten(rest))).alias("name")).select("digest", F.lower("name").alias("name"))
    return named.join(templates.select("license_id", F.lower("license_id").alias("name")).distinct(), "name").select("digest", "license_id")


def find_licenses(files: DataFrame, templates: DataFrame) -> DataFrame:
    """Return (file_id, repo_id, path, licenses, origin) for every row of ``files`` (with ``content``).

    ``licenses`` are the sorted ids that the file itself declares (origin 'file');
    else all that the licence files of the nearest folder declare in which any
    does, from the file's own up to its repository's root ('directory'); else it is
    empty ('none'). ``templates`` has license_id and text. Null and empty contents
    declare nothing, a null path or repository inherits nothing, repeated rows stay, other
    columns are ignored, and a content of any length is compared whole.
    """
    digest = F.sha2(F.col("content").cast("binary"), 256).alias("digest")
    distinct = files.where("content != ''").groupBy(digest).agg(F.first("content").alias("content"))
    contents = stored(distinct.select("digest", "content", words_of("content")), "licenses")
    found = matched(contents, templates).unionAll(tagged(contents, templates))
    declared = stored(found.groupBy("digest").agg(F.array_sort(F.collect_set("license_id")).alias("own")), "licenses")
    folder = F.regexp_extract("path", "(?s)^(.*)/[^/]*$", 1).alias("folder")
    rows = stored(files.select("file_id", "repo_id", "path", folder, digest).join(declared, "digest", "left").drop("digest"), "licenses")

    grants = rows.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE))
    granted = grants.select("repo_id", F.col("folder").alias("above"), F.explode("own").alias("one")).groupBy("repo_id", "above").agg(F.array_sort(F.collect_set("one")).alias("granted"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = rows.where("own is null").select("repo_id", "folder").distinct().select("repo_id", "folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(granted, ["repo_id", "above"]).groupBy("repo_id", "folder").agg(F.max_by("granted", F.length("above")).alias("inherited"))
    nearest = stored(nearest, "licenses")  # so that Spark can split a folder with very many files
    origin = F.when(F.col("own").isNotNull(), "file").when(F.col("inherited").isNotNull(), "directory").otherwise("none")
    licenses = F.coalesce("own", "inherited", F.array().cast("array<string>"))
    return rows.join(nearest, ["repo_id", "folder"], "left").select("file_id", "repo_id", "path", licenses.alias("licenses"), origin.alias("origin"))
