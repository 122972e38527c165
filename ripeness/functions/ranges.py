"""Version ranges, represented as sorted arrays of disjoint intervals.

Versions and bounds are encoded as positions: short string keys that sort in version order. This lets Spark's
built-in comparisons, `min`, `max` and sorting handle all interval arithmetic, for components of any size.
Each component is prefixed with a letter encoding its length, and a suffix marks the position as just before,
exactly on or just after the version:

    a1.a9.a0<   a1.a9.a0=   a1.a9.a0>   a1.b10.a0<   ...   z

An interval is a struct of two positions, `lo` and `hi`, neither of which is exactly on a version. It is empty
unless `lo < hi`, and open and closed bounds need no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BEFORE, ON, AFTER = "<", "=", ">"
MIN_POSITION = f"a0.a0.a0{BEFORE}"
INFINITY = "z"

FLAGS = ("i_empty", "i_major", "i_minor", "i_patch", "i_dev")

_BEFORE_STABLE = f"a1.a0.a0{BEFORE}"


def numbers_key_sql(components: str) -> str:
    """Build SQL that encodes a [major, minor, patch] array as a sort key, without the position suffix."""
    return f"array_join(transform(CAST({components} AS ARRAY<STRING>), n -> concat(chr(96L + length(n)), n)), '.')"


def version_sort_key(major: str, minor: str, patch: str) -> Column:
    """Return the version's sort key from its major, minor and patch columns."""
    return F.expr(
        f"concat({numbers_key_sql(f'array({major}, {minor}, {patch})')}, '{ON}')"
    )


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def intersection_sql(terms: str) -> str:
    """Build SQL that intersects an array of constraint terms. The result may include empty intervals.

    Each term matches `lo` to `hi`, except for the version in `excluded` (a `numbers_key_sql` key), if set.
    """
    combined_term = f"""named_struct('lo', array_max({terms}.lo), 'hi', array_min({terms}.hi),
                              'holes', sort_array(array_compact({terms}.excluded)))"""
    split_intervals = f"""transform(sequence(0, size(common.holes)), gap -> named_struct(
        'lo', greatest(common.lo, concat(get(common.holes, gap - 1), '{AFTER}')),
        'hi', least(common.hi, concat(get(common.holes, gap), '{BEFORE}'))))"""
    return _let_sql("common", combined_term, split_intervals)


def union_sql(intervals: str) -> str:
    """Build SQL that merges an array of arbitrary intervals into sorted, disjoint ranges.

    When lower and upper bounds are sorted independently, the union has a gap exactly where an upper
    bound is less than the next lower bound.
    """
    merged = """zip_with(filter(ends.los, (lo, i) -> coalesce(get(ends.his, i - 1) < lo, true)),
                         filter(ends.his, (hi, i) -> coalesce(hi < get(ends.los, i + 1), true)),
                         (lo, hi) -> named_struct('lo', lo, 'hi', hi))"""
    sorted_bounds = (
        "named_struct('los', sort_array(filled.lo), 'his', sort_array(filled.hi))"
    )
    return _let_sql(
        "ends",
        _let_sql(
            "filled",
            f"filter({intervals}, piece -> piece.lo < piece.hi)",
            sorted_bounds,
        ),
        merged,
    )


def contains_version(ranges: str, version_key: Column) -> Column:
    """Check whether a ranges column contains the version with the given sort key."""
    return F.exists(
        ranges, lambda interval: version_key.between(interval["lo"], interval["hi"])
    )


def contains_sql(outer: str, inner: str) -> str:
    """Build SQL that checks whether the `outer` ranges fully contain the `inner` ranges."""
    return f"forall({inner}, small -> exists({outer}, large -> large.lo <= small.lo AND small.hi <= large.hi))"


def intersect_ranges_sql(left: str, right: str) -> str:
    """Build SQL for the intersection of two ranges columns."""
    overlaps = f"transform({right}, b -> named_struct('lo', greatest(a.lo, b.lo), 'hi', least(a.hi, b.hi)))"
    return f"flatten(transform({left}, a -> filter({overlaps}, piece -> piece.lo < piece.hi)))"


def format_lower_bound_sql(lo: str) -> str:
    """Build SQL that formats a lower bound in interval notation, such as `[1.2.0,`."""
    return f"concat(if(endswith({lo}, '{BEFORE}'), '[', '('), regexp_replace({lo}, '[^0-9.]', ''), ',')"


def format_upper_bound_sql(hi: str) -> str:
    """Build SQL that formats an upper bound in interval notation, such as `2.0.0)` or `inf)`."""
    version = f"if({hi} = '{INFINITY}', 'inf', regexp_replace({hi}, '[^0-9.]', ''))"
    return f"concat({version}, if(endswith({hi}, '{AFTER}'), ']', ')'))"


def format_ranges(ranges: str) -> Column:
    """A column of ranges as text such as `[0.0.0,1.5.0) (1.5.0,inf)`, or `empty`."""
    formatted = f"transform({ranges}, ends -> concat({format_lower_bound_sql('ends.lo')}, {format_upper_bound_sql('ends.hi')}))"
    return F.expr(f"if(size({ranges}) > 0, array_join({formatted}, ' '), 'empty')")


def range_flags(ranges: str) -> list[Column]:
    """Return flags for the update types that a ranges column allows. Given its lowest bound M.m.p:

    - `i_empty`: matches no versions; all other flags are false.
    - `i_major`: has no upper bound.
    - `i_minor`: allows arbitrarily high minor versions of major M.
    - `i_patch`: allows arbitrarily high patch versions of M.m.
    - `i_dev`: matches only versions below 1.0.0.
    """

    def allows_updates_sql(num_components: int) -> str:
        prefix = (
            f"concat(substring_index(get({ranges}, 0).lo, '.', {num_components}), '.')"
        )
        return f"exists({ranges}, ends -> startswith(ends.lo, {prefix}) AND NOT startswith(ends.hi, {prefix}))"

    upper_bound = f"try_element_at({ranges}, -1).hi"
    return [
        F.expr(f"size({ranges}) = 0 AS i_empty"),
        F.expr(f"{upper_bound} <=> '{INFINITY}' AS i_major"),
        F.expr(f"{allows_updates_sql(1)} AS i_minor"),
        F.expr(f"{allows_updates_sql(2)} AS i_patch"),
        F.expr(f"coalesce({upper_bound} <= '{_BEFORE_STABLE}', false) AS i_dev"),
    ]
