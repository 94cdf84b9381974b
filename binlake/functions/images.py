"""Reading and comparing JSON row images with built-in expressions only.

Images are parsed into ``map<string, variant>``: a variant keeps every digit of
a number, distinguishes a JSON null from an absent field, and prints values in
a canonical form (object keys sorted, ``1.50`` as ``1.5``), which makes value
comparison independent of key order and number formatting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
INTEGER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT)$|^DECIMAL\((19|2[0-9]|3[0-8]),0\)$"


def image_map(image: Column | str) -> Column:
    """A JSON object as ``map<string, variant>`` (null if not an object)."""
    return F.from_json(image, "map<string,variant>")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row.

    Functions over arrays and maps compute every column expression they mention anew for each element. An image that is
    parsed inside one would be parsed once per field; bound here, it is parsed before.
    """
    return F.get(F.transform(F.array(value), use), 0)


def kind_of(value: Column) -> Column:
    """JSON kind of a variant value: e.g. ``BIGINT``, ``DECIMAL(9,2)``, ``STRING``, ``VOID`` (null)."""
    return F.schema_of_variant(value)


def is_integer(value: Column) -> Column:
    return kind_of(value).rlike(INTEGER_KIND)


def is_number(value: Column) -> Column:
    return kind_of(value).rlike(NUMERIC_KIND)


def number_digits(value: Column) -> Column:
    """A JSON number as plain digits without trailing zeros, so that equal numbers give equal text.

    Numbers in plain notation keep all of up to 38 digits. Those with an exponent are stored as doubles, which have no
    fraction from 10^18 on.
    """
    text = F.to_json(value)
    large = F.abs(F.try_variant_get(value, "$", "double")) >= 1e18
    spelt_out = F.when(large, text.try_cast("decimal(38,0)").cast("string")).otherwise(text.try_cast("decimal(38,18)").cast("string"))
    digits = F.when(kind_of(value).rlike("^(DOUBLE|FLOAT)"), F.coalesce(spelt_out, text)).otherwise(text)
    return F.regexp_replace(F.regexp_replace(digits, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def values_equal(x: Column, y: Column) -> Column:
    """JSON value equality: canonical text, or equal numbers written differently."""
    return (F.to_json(x) == F.to_json(y)) | (is_number(x) & is_number(y) & (number_digits(x) == number_digits(y)))


def differing_fields(left: Column, right: Column) -> Column:
    """Sorted names of top-level fields whose values differ or exist on one side only.

    ``left`` and ``right`` are ``map<string, variant>`` columns; a missing image counts as one without fields.
    """
    none = F.from_json(F.lit("{}"), "map<string,variant>")

    def compared(sides: Column) -> Column:
        left, right = sides["left"], sides["right"]
        lk, rk = F.map_keys(left), F.map_keys(right)

        def differs(k: Column) -> Column:
            in_l, in_r = F.array_contains(lk, k), F.array_contains(rk, k)
            both = in_l & in_r
            return (in_l != in_r) | (both & ~values_equal(F.try_element_at(left, k), F.try_element_at(right, k)))

        return F.array_sort(F.filter(F.array_union(lk, rk), differs))

    return once(F.struct(F.coalesce(left, none).alias("left"), F.coalesce(right, none).alias("right")), compared)


def field(image_map_col: Column, name: str) -> Column:
    """One top-level field as a variant (SQL null when absent)."""
    return F.try_element_at(image_map_col, F.lit(name))


def has_field(image_map_col: Column, name: str) -> Column:
    return F.array_contains(F.map_keys(image_map_col), F.lit(name))


def id_json(image: Column | str) -> Column:
    """Canonical JSON text of the image's ``id`` (so ``1`` and ``"1"`` differ)."""
    return F.to_json(field(image_map(image), "id"))


def id_text(image: Column | str) -> Column:
    """The image's ``id`` as text: digits for numbers, the string itself otherwise."""
    return F.get_json_object(image if isinstance(image, Column) else F.col(image), "$.id")


def integer_field(image: Column | str, name: str) -> Column:
    """A top-level field as bigint when it is a JSON integer, else null."""
    return F.from_json(image, f"`{name}` bigint").getField(name)
