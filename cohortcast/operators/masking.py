"""Copies of the source tables for tests, with names and addresses masked."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.sources.tables import Sources

DOMAIN = "@example.com"


def _digest(value: Column, key: str) -> Column:
    return F.sha2(F.concat(F.lit(f"{key}|"), value), 256)


def _unless_blank(value: Column, masked: Column) -> Column:
    """NULL, '' and plain spaces stay: they decide whether a row counts, and tell nothing."""
    return F.when(F.trim(value) == "", value).otherwise(masked)


def masked_name(name: str, key: str) -> Column:
    return _unless_blank(F.col(name), _digest(F.col(name), key))


def masked_address(name: str, key: str) -> Column:
    """A masked address that matches another exactly if the addresses matched: outer spaces, the
    presence of an '@' and whether it is all in lower case are kept."""
    address = F.trim(F.col(name))
    masked = F.concat(_digest(F.lower(address), key), F.when(address.contains("@"), DOMAIN).otherwise(""))
    cased = F.when(address == F.lower(address), masked).otherwise(F.upper(masked))
    return _unless_blank(F.col(name), F.concat(F.regexp_extract(name, "^ *", 0), cased, F.regexp_extract(name, r" *\z", 0)))


def mask_sources(sources: Sources, key: str) -> Sources:
    """The same tables with masked names and addresses; every audience keeps its size."""
    return replace(
        sources,
        subscribers=sources.subscribers.withColumn("name", masked_name("name", key)),
        contacts=sources.contacts.withColumn("email", masked_address("email", key)),
        hard_bounces=sources.hard_bounces.withColumn("destination", masked_address("destination", key)),
    )
