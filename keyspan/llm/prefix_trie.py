"""The trie of all beginnings that conversations share, with totals for each subtree.

The trie is laid out by halves. Sequences are cut at half their depth, and
every cut gets a name that stands for the turns before it. What comes before
the cuts is the upper trie; what follows a cut is a lower trie below its name.
Both are cut again in the same way, all at the same time, down to single turns
(:func:`prefix_names`). Totals go back up in the reverse order: at each cut
the totals of the lower tries are grafted onto the upper one
(:func:`subtree_totals`).

Names are digests, so equal beginnings get equal names in every task, and no
table of names is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyspan.llm.columns import named
from keyspan.llm.digests import number_list_digests
from keyspan.llm.storage import settle

#: Halvings within a stretch of a conversation; a stretch of 2 ** LEVELS turns is worked on by one task.
LEVELS = 8
#: Turn numbers that one task puts in order.
RANKED = 1 << 10


def _digest(*parts: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def root_name() -> Column:
    return F.unhex(F.lit("00" * 16))


def number_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """``conversation``, ``position`` (from 1), ``role`` and ``text`` of each turn.

    Turns are ordered by ``turn``, nulls first, and equal ones by role and
    text; null roles and texts are empty. Rows without a conversation id are
    left out. A long conversation is numbered in stretches of ``turn`` values.
    """
    plain = rows.select(named(conversation).cast("long").alias("conversation"), named(turn).cast("long").alias("turn"),
                        F.coalesce(named(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(named(text).cast("string"), F.lit("")).alias("text")).filter("conversation IS NOT NULL")
    # null turns come first, in a stretch of their own
    plain = plain.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / RANKED), F.lit(-(1 << 62)).cast("long")))
    sizes = plain.groupBy("conversation", "stretch").count()
    earlier = Window.partitionBy("conversation").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("conversation", "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("conversation", "stretch").orderBy("turn", "role", "text")
    return (plain.join(before, ["conversation", "stretch"])
            .select("conversation", (F.col("before") + F.row_number().over(within)).alias("position"), "role", "text"))


def prefix_names(turns: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``turns`` (``conversation``, ``at`` from 0 without gaps, ``content``) with ``above`` and ``name``.

    ``name`` stands for the conversation's turns up to this one, ``above`` for
    those before it. Each binary digit 1 in the number of turns is a cut; the
    name gathers what lies between the cuts, from the highest digit to the
    lowest. Conversations of ``2 ** levels`` turns or more are cut into
    stretches first; these are named in the same way, each as one long turn.
    ``turns`` should be a written table.
    """
    size = 1 << levels
    at = F.col("at")
    order = Window.partitionBy("conversation", F.floor(at / size)).orderBy("at")
    runs = turns.withColumn("_run_0", F.col("content"))
    for k in range(levels):  # digests of the aligned runs of 2, 4, 8, ... turns, each on the run's last turn
        ends = (at + 1) % (2 << k) == 0
        runs = runs.withColumn(f"_run_{k + 1}", F.when(ends, _digest(F.lag(f"_run_{k}", 1 << k).over(order),
                                                                     F.col(f"_run_{k}"))))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = runs.select(*turns.columns, *[F.last(f"_run_{k}", ignorenulls=True).over(so_far).alias(f"_run_{k}")
                                         for k in range(levels)])
    top = first = root_name()
    if not turns.filter(at + 1 >= size).isEmpty():
        stretches = settle(runs.filter(F.col(f"_run_{levels}").isNotNull()).select(
            "conversation", F.floor(at / size).alias("at"), F.col(f"_run_{levels}").alias("content")))
        tops = settle(prefix_names(stretches, levels).select("conversation", (F.col("at") + 1).alias("_whole"), "name"))
        for name, whole in (("_top", F.floor((at + 1) / size)), ("_first", F.floor(at / size))):
            cuts = cuts.withColumn("_whole", whole).join(tops.withColumnRenamed("name", name), ["conversation", "_whole"],
                                                         "left").drop("_whole")
        top, first = F.coalesce("_top", root_name()), F.coalesce("_first", root_name())
    cuts = cuts.withColumn("name", top).withColumn("_first", first)
    for k in reversed(range(levels)):
        below = (at + 1).bitwiseAND(1 << k) != 0
        cuts = cuts.withColumn("name", F.when(below, _digest(F.col("name"), F.col(f"_run_{k}"))).otherwise(F.col("name")))
    return cuts.select(*turns.columns, F.coalesce(F.lag("name").over(order), "_first").alias("above"), "name")


def subtree_totals(nodes: DataFrame, places: DataFrame, values: list[str]) -> DataFrame:
    """``name`` and the sums of ``values`` over each node's subtree, itself included.

    ``nodes`` (``name``, ``above``, ``depth`` from 1, ``member``, ``values``) are all
    nodes of a trie but its root, which gets a row, too. ``places`` (``conversation``,
    ``depth``, ``name``) says where each ``member`` passes. Tries of a single
    level are joined into tries of two levels, these into tries of four, and so on:
    what a lower trie sums up to is added to the nodes above its cut.
    """
    height = nodes.agg(F.max("depth")).first()[0] or 0
    ways = settle(places.join(nodes.select(F.col("member").alias("conversation")).distinct(), "conversation", "left_semi"))
    sums = [F.sum(v).alias(v) for v in values]
    span = 1
    while span < height:
        block = F.floor((F.col("depth") - 1) / span)
        lower = (nodes.filter((F.col("depth") - 1) % (2 * span) == span).groupBy(F.col("above").alias("name")).agg(*sums))
        cut = lower.join(nodes.select("name", "member", "depth"), "name").select(
            F.col("member").alias("conversation"), block.alias("block"), *values)
        grafted = (ways.select("conversation", block.alias("block"), "name").join(cut, ["conversation", "block"])
                   .groupBy("name").agg(*[F.sum(v).alias(f"_{v}") for v in values]))
        nodes = settle(nodes.join(grafted, "name", "left").select(
            "name", "above", "depth", "member", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]))
        span *= 2
    root = nodes.filter("depth = 1").agg(*sums).select(root_name().alias("name"), *[F.coalesce(v, F.lit(0)).alias(v) for v in values])
    return nodes.select("name", *values).unionAll(root)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each different beginning of the conversations, the empty one included.

    ``turns`` has ``conversation``, ``position`` (from 1 without gaps), ``role``
    and ``text``, as :func:`number_turns` returns them; ``conversations`` has the ids in
    ``conversation``, also of those without turns. The result:

    * ``conv_id``: the smallest id among the node's members, the conversations that begin so
    * ``depth``: the number of turns; ``parent_conv_id``: ``conv_id`` of the node one turn shorter
    * ``n_convs``: members; ``n_children``: nodes one turn longer; ``n_leaves``: ends of the trie below, or itself
    * ``saved_tokens``: characters that storing or computing each node once saves in its subtree
    * ``ends_sha256``: digest of the ids of the members that end here, ascending and joined by commas

    Without conversations there are no nodes. Repeated ids count once; a
    position given twice is an error of the input and makes nodes that don't join up.
    """
    ids = settle(conversations.select("conversation").filter("conversation IS NOT NULL").distinct())
    content = _digest(F.length("role").cast("string").cast("binary"), F.lit(b":"), F.col("role").cast("binary"),
                      F.col("text").cast("binary"))
    sequences = settle(turns.select("conversation", (F.col("position") - 1).alias("at"), content.alias("content"),
                                    F.length("text").alias("chars")))
    places = settle(prefix_names(sequences).select("conversation", (F.col("at") + 1).alias("depth"), "name", "above", "chars"))

    everyone = ids.agg(F.min("conversation").alias("member"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        root_name().alias("name"), F.lit(None).cast("binary").alias("above"), F.lit(0).cast("long").alias("depth"), "member",
        "n_convs", F.lit(0).alias("chars"))
    nodes = settle(places.groupBy("name").agg(
        F.first("above").alias("above"), F.first("depth").alias("depth"), F.min("conversation").alias("member"),
        F.count("*").alias("n_convs"), F.first("chars").alias("chars")).unionByName(everyone))

    # below a node with one member there is nothing but the rest of that conversation: one leaf, nothing saved
    children = nodes.filter("depth > 0").groupBy(F.col("above").alias("name")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    nodes = settle(nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                   .withColumn("leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.coalesce("single", F.lit(0))))
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")).drop("single", "chars"))
    shared = nodes.filter("n_convs > 1 AND depth > 0").select("name", "above", "depth", "member", "leaves", "saved")
    totals = subtree_totals(settle(shared), places.select("conversation", "depth", "name"), ["leaves", "saved"])

    last = places.groupBy("conversation").agg(F.max_by("name", "depth").alias("name"))
    ends = settle(ids.join(last, "conversation", "left").select(F.coalesce("name", root_name()).alias("name"),
                                                                F.col("conversation").alias("number")))
    parents = nodes.select(F.col("name").alias("above"), F.col("member").alias("parent_conv_id"))
    own_leaves = F.when(F.col("depth") == 0, F.col("leaves")).otherwise(0)
    found = (nodes.join(totals.withColumnRenamed("leaves", "below").withColumnRenamed("saved", "saved_below"), "name", "left")
             .join(number_list_digests(ends), "name", "left").join(parents, "above", "left"))
    return found.select(
        F.col("member").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
        F.when(F.col("n_convs") == 1, 1).otherwise(F.col("below") + own_leaves).cast("long").alias("n_leaves"),
        F.coalesce("saved_below", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
