"""Labels derived from dimension columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Area names and the level each belongs to (A: north and east China, B: south
# and central, C: north-west and south-west); every other area is D Level.
AREA_LEVELS = {
    "华北": "A Level",
    "华东": "A Level",
    "华南": "B Level",
    "华中": "B Level",
    "西北": "C Level",
    "西南": "C Level",
}
OTHER_AREA_LEVEL = "D Level"

SELF_OPERATED = "Self"
THIRD_PARTY = "Third Party"


def area_level(area: Column) -> Column:
    """The level of an area, matched exactly; null and unknown areas are D."""
    expr = None
    for level in sorted(set(AREA_LEVELS.values())):
        names = [a for a, lv in AREA_LEVELS.items() if lv == level]
        cond = area.isin(names)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(OTHER_AREA_LEVEL))


def product_status(extend_info: Column) -> Column:
    """``Self`` when the JSON object's top-level ``product_status`` is the
    number 0 or the string "0", else ``Third Party``; unreadable JSON, a
    missing field and null are Third Party and never fail the job."""
    # In brackets, text after the object makes the whole invalid or a second element.
    parsed = F.try_parse_json(F.concat(F.lit("["), extend_info, F.lit("]")))
    # As JSON, a text keeps its quotes, so "0.0" differs from the number 0.0.
    status = F.to_json(F.try_variant_get(parsed, "$[0].product_status", "variant"))
    alone = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(alone & status.rlike(r'^(-?0(\.0+)?|"0")$'), F.lit(SELF_OPERATED)).otherwise(F.lit(THIRD_PARTY))


def city_label(city_id: Column, city_name: Column) -> Column:
    """``city_id:city_name``, the name exactly as stored."""
    return F.concat(city_id.cast("string"), F.lit(":"), city_name)
