"""Tables that are safe to give away or to keep: merged small areas, and posts without what their authors took back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts that the service shows in place of a deleted or removed one.
ERASED_TEXTS = ("[deleted]", "[removed]")


def publishable_areas(located: DataFrame, work_dir: str, least: int = 10) -> DataFrame:
    """``(area, posts, authors)`` of areas that ``least`` different authors or more name; smaller ones join the area around them.

    ``located`` has ``id``, ``author`` (null when deleted) and ``full_address``.  An
    address names ever larger areas, parted by commas; the last is '', the
    whole world, where null addresses start.  From the most detailed areas on,
    an area with enough authors is published, and any other hands its posts
    up.  What '' is left with is withheld if it has too few authors.

    One round for each part of the longest address; a round reads only areas
    of its own level and what smaller ones handed up, written to ``work_dir``.
    """
    spark = located.sparkSession
    parts = F.filter(F.transform(F.split(F.coalesce("full_address", F.lit("")), ","), lambda p: F.trim(p)), lambda p: p != "")
    rows = located.select("id", "author", parts.alias("parts")).distinct().withColumn("level", F.size("parts"))
    rows.write.partitionBy("level").parquet(f"{work_dir}/level-all.parquet")
    rows = spark.read.schema("id string, author string, parts array<string>, level int").parquet(f"{work_dir}/level-all.parquet")
    top = rows.agg(F.max("level")).first()[0]
    published, handed = [], None
    for level in range(top if top is not None else -1, -1, -1):
        held = rows.where(F.col("level") == level).select("id", "author", F.array_join("parts", ", ").alias("area"), "parts")
        held = held.unionByName(handed).distinct() if handed is not None else held
        # Posts per author first, so that no area's posts meet in one task; a post has one author.
        sizes = (held.groupBy("area", "author").agg(F.count("*").alias("posts"))
                 .groupBy("area").agg(F.sum("posts").alias("posts"), F.count("author").alias("authors")))
        sizes.write.parquet(f"{work_dir}/sizes-{level}.parquet")
        sizes = spark.read.parquet(f"{work_dir}/sizes-{level}.parquet")
        published.append(sizes.where(F.col("authors") >= least))
        if level:
            up = held.join(sizes.where(F.col("authors") < least).select("area"), "area", "left_semi")
            around = F.slice("parts", 2, level)
            up.select("id", "author", F.array_join(around, ", ").alias("area"), around.alias("parts")).write.parquet(f"{work_dir}/handed-{level}.parquet")
            handed = spark.read.parquet(f"{work_dir}/handed-{level}.parquet")
    result = published[0] if published else spark.createDataFrame([], "area string, posts long, authors long")
    for table in published[1:]:
        result = result.unionByName(table)
    return result


def erasures(latest: DataFrame) -> DataFrame:
    """``(id, erased_text, no_author)`` of the posts whose current row (``latest``) shows a deleted text or no author."""
    return (latest.select("id", F.when(F.col("selftext").isin(*ERASED_TEXTS), F.col("selftext")).alias("erased_text"),
                          F.col("author").isNull().alias("no_author"))
            .where("erased_text is not null or no_author"))


def forget(records: DataFrame, erased: DataFrame) -> DataFrame:
    """``records`` (``id``, ``selftext``, ``author`` and any others) without the texts and author names that are gone.

    Every record of a post takes its current placeholder for the text, and
    loses the author if the current row names none.  Other columns, records of
    other posts and the number of rows stay as they are.
    """
    marked = records.join(erased, "id", "left")
    values = {"selftext": F.coalesce("erased_text", "selftext"),
              "author": F.when(~F.coalesce("no_author", F.lit(False)), F.col("author"))}
    return marked.select(*[values[c].alias(c) if c in values else F.col(c) for c in records.columns])
