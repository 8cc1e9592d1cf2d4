"""Place names that nearly match, by the number of single-letter edits between them.

Comparing every pair of names isn't needed.  If two names are at most ``k`` edits apart and one is
cut into ``k + 1`` pieces, an edit can spoil one piece only, so one piece stands unchanged in the
other name, at most ``k`` places away.  Names that share no such piece never meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cirrus.functions.text import strip_space


def comparable(name: Column) -> Column:
    return F.lower(strip_space(name))


def _piece_start(length: Column, number: int, pieces: int) -> Column:
    """Where piece ``number`` of a name of ``length`` letters begins, from 0."""
    return F.floor(length * number / pieces).cast("int")


def near_names(asked: DataFrame, known: DataFrame, max_edits: int) -> DataFrame:
    """``asked, known, edits`` for all names at most ``max_edits`` apart.  Both inputs have one
    column of distinct names, ``asked`` and ``known``."""
    pieces = max_edits + 1
    length = F.length("known")
    cut = [F.struct(
        length.alias("length"), F.lit(n).alias("number"),
        F.substring(F.col("known"), _piece_start(length, n, pieces) + 1,
                    _piece_start(length, n + 1, pieces) - _piece_start(length, n, pieces)).alias("piece"))
        for n in range(pieces)]
    index = known.select("known", F.inline(F.array(*cut)))

    # The same places, and those up to max_edits beside them, for each length that is near enough.
    lengths = F.sequence(F.greatest(F.length("asked") - max_edits, F.lit(0)), F.length("asked") + max_edits)
    sized = asked.select("asked", F.explode(lengths).alias("length"))
    around = [F.struct(
        F.lit(n).alias("number"), (_piece_start(F.col("length"), n, pieces) + shift).alias("start"),
        (_piece_start(F.col("length"), n + 1, pieces) - _piece_start(F.col("length"), n, pieces)).alias("size"))
        for n in range(pieces) for shift in range(-max_edits, max_edits + 1)]
    probes = (
        sized.select("asked", "length", F.inline(F.array(*around)))
        .where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.length("asked")))
        .select("asked", "length", "number", F.substring(F.col("asked"), F.col("start") + 1, F.col("size")).alias("piece"))
        .distinct())
    pairs = probes.join(index, ["length", "number", "piece"]).select("asked", "known").distinct()
    return pairs.withColumn("edits", F.levenshtein("asked", "known")).where(F.col("edits") <= max_edits)


def match_misspelt_places(place_names: DataFrame, locations: DataFrame, max_edits: int = 2) -> DataFrame:
    """``request_id, city, country`` of each request with the ``id, city_name, country_code`` of the
    known location whose name takes the fewest ``edits``, at most ``max_edits``.

    Case and white space around a name don't count.  The country must match exactly if it is given;
    ties go to the smallest country code, then the lowest id.  Equal names are compared once.
    """
    requests = place_names.withColumn("asked", comparable(F.col("city")))
    places = locations.select(comparable(F.col("city_name")).alias("known"), "id", "city_name", "country_code")
    near = near_names(requests.select("asked").where("asked is not null").distinct(),
                      places.select("known").where("known is not null").distinct(), max_edits)
    # One place for each name and country, so a name that very many places have brings few along.
    first = places.groupBy("known", "country_code").agg(F.min_by(F.struct("id", "city_name"), "id").alias("place"))
    candidates = near.join(first, "known").select(
        "asked", F.struct("edits", "country_code", "place.id", "place.city_name").alias("match"))
    best = candidates.groupBy("asked", F.col("match.country_code").alias("_country")).agg(F.min("match").alias("match"))
    anywhere = best.groupBy("asked").agg(F.min("match").alias("match")).withColumn("_country", F.lit(None).cast("string"))
    matched = best.where("_country is not null").unionByName(anywhere).withColumnRenamed("asked", "_asked")
    return requests.join(
        matched, (F.col("asked") == F.col("_asked")) & F.col("country").eqNullSafe(F.col("_country")), "left",
    ).select("request_id", "city", "country", "match.id", "match.city_name", "match.country_code", "match.edits")
