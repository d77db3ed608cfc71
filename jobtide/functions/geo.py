"""Country and city from a geocoder answer: structured attributes first, then the address text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.text import strip


def _first_present(attrs: Column, keys) -> Column:
    """Value under the first key that is present in the map (present but empty counts as found)."""
    expr = F.lit(None).cast("string")
    for k in reversed(keys):
        expr = F.when(F.map_contains_key(attrs, F.lit(k)), F.element_at(attrs, F.lit(k))).otherwise(expr)
    return F.when(attrs.isNotNull(), expr)


def address_first(address: Column) -> Column:
    return strip(F.substring_index(address, ",", 1))


def address_last(address: Column) -> Column:
    return strip(F.substring_index(address, ",", -1))


def country_of(address: Column, attrs: Column) -> Column:
    """'Country', else 'CntryName'; when missing or empty, the last address part."""
    v = _first_present(attrs, ["Country", "CntryName"])
    return F.coalesce(F.nullif(v, F.lit("")), address_last(address))


def city_of(address: Column, attrs: Column) -> Column:
    """'City', else 'Region', else 'District'; when missing or empty, the first address part."""
    v = _first_present(attrs, ["City", "Region", "District"])
    return F.coalesce(F.nullif(v, F.lit("")), address_first(address))


def province_name(city: Column) -> Column:
    """Province text: the part before the first comma, stripped."""
    return strip(F.substring_index(city, ",", 1))
