"""Mix sources to target weights by dependent rounding of copy counts.

A source whose target is 1.4 times its size needs 1.4 copies of each document on average. Every
document gets the whole part; the fractions are rounded by the pivotal method. Two open documents
meet, as many words as possible move from one to the other, at random but fair in direction, and at
least one of them ends at no or one more copy. The words taken from a source never change by this, so
the mix is off by one document at most. The meetings form a tree: small groups are settled first,
each passes on one open document, and those meet again until one is left per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from beatline.llm.text import WORD, content, packed, spare_name, stored, unit_draw, unpacked


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.regexp_count(content(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Per ``source`` with a ``source_size``: the ``target`` number of words.

    Sources in code point order, null last, weigh ``weights`` in turn and share the total size. A target
    above ``most`` times its source's size stops there, and the excess is shared by weight again until
    none is above.
    """
    # A source's place: the rows of the sorted table are numbered per partition and the partitions counted.
    placed = stored(sizes.orderBy(F.col("source").asc_nulls_last())
                    .withColumn("place", F.monotonically_increasing_id())
                    .withColumn("part", F.shiftright("place", 33)), "source_places")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.col("start") + F.col("place").bitwiseAND(2**33 - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = stored(placed.join(starts, "part").select("source", "source_size", weight.alias("weight")),
                     "source_weights")
    # The level is the number of words per unit of weight; it only rises, as sources reach their stop.
    stop, level, stopped = F.col("source_size") * most, 0.0, -1
    while True:
        full = stop <= F.col("weight") * level
        now = weighed.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, stop)).alias("held"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open"), F.count(F.when(full, 1)).alias("n")).first()
        if not now["open"] or now["n"] == stopped:
            break
        level, stopped = (now["total"] - (now["held"] or 0.0)) / now["open"], now["n"]
    return weighed.select("source", "source_size", F.least(stop, F.col("weight") * level).alias("target"))


#: One meeting of the open document ``a`` with the next document ``b``. ``up`` words can move to a, ``down`` to b.
_MEET = """
aggregate(
  slice(units, 2, size(units)),
  named_struct('open', units[0], 'done', cast(array() as array<struct<id:{id}, size:bigint, taken:int>>)),
  (s, b) -> transform(
    array(named_struct('a', s.open, 'b', b,
      'up', least(s.open.mass * (1 - s.open.share), b.mass * b.share),
      'down', least(s.open.mass * s.open.share, b.mass * (1 - b.share)),
      'u', shiftrightunsigned(xxhash64({seed}, s.open.id, s.open.size, b.id, b.size), 11) / {scale}D)),
    m -> CASE
      WHEN m.u * (m.up + m.down) < m.down AND m.a.mass * (1 - m.a.share) <= m.b.mass * m.b.share
        THEN named_struct('open', named_struct('id', m.b.id, 'size', m.b.size, 'mass', m.b.mass, 'share', m.b.share - m.up / m.b.mass),
                          'done', array_append(s.done, named_struct('id', m.a.id, 'size', m.a.size, 'taken', 1)))
      WHEN m.u * (m.up + m.down) < m.down
        THEN named_struct('open', named_struct('id', m.a.id, 'size', m.a.size, 'mass', m.a.mass, 'share', m.a.share + m.up / m.a.mass),
                          'done', array_append(s.done, named_struct('id', m.b.id, 'size', m.b.size, 'taken', 0)))
      WHEN m.a.mass * m.a.share <= m.b.mass * (1 - m.b.share)
        THEN named_struct('open', named_struct('id', m.b.id, 'size', m.b.size, 'mass', m.b.mass, 'share', m.b.share + m.down / m.b.mass),
                          'done', array_append(s.done, named_struct('id', m.a.id, 'size', m.a.size, 'taken', 0)))
      ELSE named_struct('open', named_struct('id', m.a.id, 'size', m.a.size, 'mass', m.a.mass, 'share', m.a.share - m.down / m.a.mass),
                        'done', array_append(s.done, named_struct('id', m.b.id, 'size', m.b.size, 'taken', 1)))
    END)[0])
"""


def round_shares(units: DataFrame, seed: int = 7, group: int = 64) -> DataFrame:
    """Round each unit's ``share`` (0 to 1) to ``taken`` 0 or 1 so that the sum of mass * share per source holds.

    ``units`` has source, id, size, mass, share and ``peers`` (units of the source). About ``group`` of
    them meet in one row at a time.
    """
    kind = dict(units.dtypes)["id"]
    meet = F.expr(_MEET.format(id=kind, seed=seed, scale=2**53))
    most = units.agg(F.max("peers")).first()[0] or 1
    cell = F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.ceil(F.col("peers") / group))
    rows = units.select("source", cell.alias("cell"), F.struct("id", "size", "mass", "share").alias("unit"))
    settled, cells, level = None, -(-most // group), 0
    while True:
        # Large documents meet first, so that the one left open is small and little is lost by rounding it.
        ordered = F.array_sort(F.collect_list(F.struct((-F.col("unit.mass")).alias("order"), "unit")))
        met = (rows.groupBy("source", "cell").agg(F.transform(ordered, lambda x: x["unit"]).alias("units"))
               .select("source", "cell", meet.alias("m")))
        met = stored(met.select("source", "cell", "m.open", "m.done"), f"mixing_level_{level}")
        done = met.select("source", F.explode("done").alias("d")).select("source", "d.*")
        settled = done if settled is None else settled.unionByName(done)
        if cells == 1:
            break
        cells, level = -(-cells // group), level + 1
        rows = met.select("source", F.floor(F.col("cell") / group).alias("cell"), F.col("open").alias("unit"))
    last = met.select("source", "open.id", "open.size",
                      (unit_draw(seed, "last", F.col("source")) < F.col("open.share")).cast("int").alias("taken"))
    return settled.unionByName(last)


def mix_copies(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
               weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 7,
               out: str = "mix") -> DataFrame:
    """The rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` in one struct column ``out``.

    Rows that agree in source, key and size are one unit and get the same number of copies. Documents of
    size 0 change no total and are rounded one by one. The same input gives the same mix. A null source is
    a source of its own; an empty table gives an empty result.
    """
    sized = stored(docs.select(F.col(source).alias("source"), F.col(key).alias("id"), size.alias("size"))
                   .groupBy("source", "id", "size").agg(F.count(F.lit(1)).alias("rows")), "mixing_units")
    sums = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                       F.count(F.lit(1)).alias("peers"))
    targets = (source_targets(sums.select("source", "source_size"), weights, most)
               .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    targets = stored(targets.alias("t").join(sums.select(F.col("source").alias("s"), "peers"),
                                             F.col("source").eqNullSafe(F.col("s"))).drop("s"), "source_targets")
    rates = targets.withColumnRenamed("source", "s")
    rated = sized.join(rates, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    share = F.col("rate") - F.floor("rate")
    open_units = (rated.where((share > 0) & (F.col("size") > 0))
                  .select("source", "id", "size", "peers", (F.col("size") * F.col("rows")).cast("double").alias("mass"),
                          share.alias("share")))
    taken = round_shares(open_units, seed).select(F.col("source").alias("s"), F.col("id").alias("i"), F.col("size").alias("z"), "taken")
    same = (F.col("source").eqNullSafe(F.col("s")) & F.col("id").eqNullSafe(F.col("i")) & (F.col("size") == F.col("z")))
    alone = (unit_draw(seed, F.col("source"), F.col("id")) < share).cast("int")
    copies = F.floor("rate").cast("int") + F.coalesce("taken", F.when(F.col("size") == 0, alone), F.lit(0))
    mixed = rated.join(taken, same, "left").select(
        F.col("source").alias("_source"), F.col("id").alias("_id"), F.col("size").alias("_size"),
        F.struct("size", "source_size", "target", copies.alias("copies")).alias("mix"))
    rows = packed(docs, source=F.col(source), id=F.col(key), size=size)
    same = (F.col("source").eqNullSafe(F.col("_source")) & F.col("id").eqNullSafe(F.col("_id")) & (F.col("size") == F.col("_size")))
    return unpacked(rows.join(mixed, same), docs, **{out: F.col("mix")})


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                  weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 7) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, with the columns of ``docs``."""
    mix, turn = spare_name(docs, "mix"), spare_name(docs, "turn")
    mixed = mix_copies(docs, word_count(F.col(text)), key, source, weights, most, seed, mix)
    copies = F.array_repeat(F.lit(0), F.col(mix)["copies"])
    return mixed.select(*docs.columns, F.explode(copies).alias(turn)).drop(turn)
