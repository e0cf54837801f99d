"""Skew-resistant pair generation within groups, using blocks of bounded size.

Overlap is counted over each author's community pairs, and a placeholder account or bot appears in
nearly every community. Naively exploding such an author's k communities would put k*k/2 rows in
one task. Instead, each group is split into blocks, and each *block pair* is shuffled independently.
This bounds arrays at the block size and the output per block pair at the block size squared, and
distributes large groups across the cluster. Typical groups fit in a single block pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, greatest, least

from coaudience.operators.skew import join_skewed
from coaudience.workspace import materialize, get_parallelism

BLOCK_SIZE = 256

PAIR_COLUMNS = ("community_a", "community_b")


def generate_member_pairs(
    members: DataFrame,
    group_columns: Sequence[str] = ("author",),
    item: str = "community",
    *,
    carry: Sequence[str] = (),
    with_self: bool = False,
    involving: str | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row per unordered item pair in each group. Items must be distinct and non-null.

    ``item`` and each ``carry`` column are returned twice, suffixed ``_a`` and ``_b``, with the
    smaller item first. ``with_self`` also pairs each item with itself.

    ``involving`` names a boolean flag column. If set, only pairs with a flagged member are
    generated, at a cost proportional to their number, and a flagged member comes first instead of
    the smaller one.

    Rows are streamed, so a downstream aggregation combines pairs before the shuffle. Each group is
    indexed in a single task, so use `generate_large_group_pairs` for groups of unbounded size.
    """
    fields = [item, *carry]
    indexed_members = _index_group_members(members, group_columns, item, involving)
    if not with_self:
        indexed_members = indexed_members.filter("_size > 1")
    block_pairs = _build_block_pairs(indexed_members, group_columns, fields, block_size)
    pair_exprs = (f"{side}.{name} AS {name}_{side}" for name in fields for side in "ab")
    return (
        block_pairs.selectExpr(*group_columns, "_seconds", "explode(_firsts) AS a")
        .selectExpr(*group_columns, "a", "explode(_seconds) AS b")
        .filter("a._place <= b._place" if with_self else "a._place < b._place")
        .selectExpr(*group_columns, *pair_exprs)
    )


def _index_group_members(
    members: DataFrame, group_columns: Sequence[str], item: str, flag_column: str | None
) -> DataFrame:
    """Add the row number (``_place``), group size (``_size``) and flagged count (``_marks``).

    Flagged members are numbered first, and groups with none are dropped. Without ``flag_column``,
    all members count as flagged.
    """
    order_by = f"{flag_column} DESC, {item}" if flag_column else item
    ordered_window = f"PARTITION BY {', '.join(group_columns)} ORDER BY {order_by}"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return members.selectExpr(
        "*",
        f"row_number() OVER ({ordered_window}) AS _place",
        f"count(*) OVER ({unbounded_window}) AS _size",
        f"count_if({flag_column or 'true'}) OVER ({unbounded_window}) AS _marks",
    ).filter("_marks > 0")


def _build_block_pairs(
    indexed_members: DataFrame,
    group_columns: Sequence[str],
    fields: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Collect the members of each block pair into two arrays.

    ``_firsts`` holds the lower block's flagged members, and ``_seconds`` the entire higher block.
    """
    last_paired_block = f"(if(_place <= _marks, _size, _marks) - 1) div {block_size}"
    member_struct = f"struct(_place, {', '.join(fields)})"
    block_pair_keys = [*group_columns, "_low", "_high"]
    return (
        indexed_members.selectExpr(
            "*",
            f"(_place - 1) div {block_size} AS _block",
            f"explode(sequence(0, {last_paired_block})) AS _partner",
        )
        .selectExpr(
            "*",
            "least(_block, _partner) AS _low",
            "greatest(_block, _partner) AS _high",
        )
        .repartition(get_parallelism(indexed_members.sparkSession), *block_pair_keys)
        .groupBy(*block_pair_keys)
        .agg(
            expr(
                f"collect_list(if(_block = _low AND _place <= _marks, {member_struct}, NULL)) _firsts"
            ),
            expr(f"collect_list(if(_block = _high, {member_struct}, NULL)) _seconds"),
        )
    )


def generate_large_group_pairs(
    members: DataFrame,
    group_column: str,
    item: str,
    *,
    carry: Sequence[str] = (),
    involving: str = "true",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Generate pairs of distinct items, smaller item first, for groups of unbounded size.

    Unlike `generate_member_pairs`, this hashes members into blocks based on the group's size, so no
    task has to process a whole group. Members matching the SQL predicate ``involving`` go into
    separate blocks, and only pairs with at least one such member are generated.
    """
    fields = [item, *carry]
    member_struct = f"struct({', '.join(fields)}, {involving} AS _marked) AS _member"
    members = materialize(members.selectExpr(group_column, member_struct))
    group_stats = materialize(
        members.groupBy(group_column)
        .agg(
            count("*").alias("_size"),
            expr(f"ceil(count_if(_member._marked) / {block_size}) AS _marked_blocks"),
            expr(
                f"ceil(count_if(NOT _member._marked) / {block_size}) AS _other_blocks"
            ),
        )
        .filter("_size > 1 AND _marked_blocks > 0")
    )
    block_id = f"""if(_member._marked, pmod(xxhash64(_member.{item}), _marked_blocks),
                   _marked_blocks + pmod(xxhash64(_member.{item}), _other_blocks))"""
    paired_blocks = (
        "sequence(0, _marked_blocks + if(_member._marked, _other_blocks, 0) - 1)"
    )
    is_ordered = f"a.{item} < b.{item}"
    block_pair_keys = [group_column, "_low", "_high"]
    return (
        join_skewed(members, group_stats, group_column, "_size")
        .selectExpr(
            group_column,
            "_member",
            f"{block_id} AS _block",
            f"explode({paired_blocks}) AS _partner",
        )
        .selectExpr(
            "*",
            "least(_block, _partner) AS _low",
            "greatest(_block, _partner) AS _high",
        )
        .repartition(get_parallelism(members.sparkSession), *block_pair_keys)
        .groupBy(*block_pair_keys)
        .agg(
            expr("collect_list(if(_block = _low, _member, NULL)) AS _firsts"),
            expr("collect_list(if(_block = _high, _member, NULL)) AS _seconds"),
        )
        .selectExpr(
            group_column, "_low < _high AS _apart", "_seconds", "explode(_firsts) AS a"
        )
        .selectExpr(group_column, "_apart", "a", "explode(_seconds) AS b")
        .filter(f"_apart OR {is_ordered}")
        .selectExpr(
            group_column,
            *(
                f"if({is_ordered}, {side}.{name}, {other_side}.{name}) AS {name}_{side}"
                for name in fields
                for side, other_side in ("ab", "ba")
            ),
        )
    )


def count_shared_authors(
    members: DataFrame, scope: Sequence[str] = (), with_self: bool = False
) -> DataFrame:
    """Count ``shared_authors`` for each overlapping pair ``community_a < community_b``.

    ``with_self`` adds self-pairs, whose count is the community's audience size.
    """
    pairs = generate_member_pairs(members, [*scope, "author"], with_self=with_self)
    return pairs.groupBy(*scope, *PAIR_COLUMNS).agg(count("*").alias("shared_authors"))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Add the reverse of every pair except self-pairs. Other columns are copied unchanged."""
    forward = "struct(community_a, community_b)"
    backward = "struct(community_b AS community_a, community_a AS community_b)"
    directions = (
        f"if(community_a = community_b, array({forward}), array({forward}, {backward}))"
    )
    other_columns = [column for column in pairs.columns if column not in PAIR_COLUMNS]
    return pairs.selectExpr(f"inline({directions})", *other_columns).select(
        *pairs.columns
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``community_a <= community_b``. No other columns are swapped."""
    return pairs.withColumns(
        {"community_a": least(*PAIR_COLUMNS), "community_b": greatest(*PAIR_COLUMNS)}
    )


def join_pair_attributes(
    pairs: DataFrame,
    attributes: DataFrame,
    item: str = "community",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join ``attributes``, which has one row per ``item``, to both sides of each pair."""
    columns_to_suffix = [column for column in attributes.columns if column not in scope]
    joined = pairs
    for side in "ab":
        side_attributes = attributes.withColumnsRenamed(
            {name: f"{name}_{side}" for name in columns_to_suffix}
        )
        joined = joined.join(side_attributes, [*scope, f"{item}_{side}"])
    added_columns = [
        f"{name}_{side}" for name in columns_to_suffix if name != item for side in "ab"
    ]
    return joined.select(*pairs.columns, *added_columns)
