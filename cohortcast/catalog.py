"""Segment rules, shared selection policy and seed recipients.

A welcome step is one row of the segment catalog: which activation day it draws from, which
subscription types and plan codes it accepts, and whether holders of another plan are left
out. A NULL rule means no constraint. Adding a step is adding a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import schemas
from cohortcast.functions.text import export_clean
from cohortcast.sources.local import local_frame


@dataclass(frozen=True)
class Policy:
    """Constants every segment shares: which contacts, people, lines and orders qualify."""

    contact_active: str = "Y"
    contact_default: str = "Y"
    contact_type: str = "03"
    person_types: tuple[str, ...] = ("N", "M")
    product_pattern: str = "%PRODUCTO_MARCA%"
    order_state: str = "CO"
    order_status: str = "ACTIVO"
    order_types: tuple[str, ...] = ("NUEVO", "RENOVACION")


DEFAULT_POLICY = Policy()

# Job names in the run ledger: the upstream load that must finish first, and this job.
UPSTREAM_JOB = "Adempiere"
WELCOME_JOB = "Bienvenida nuevos clientes [Marca]"
# Values this job records about itself in the ledger.
WELCOME_LANGUAGE = "NodeJS"
WELCOME_FREQUENCY = "Diaria"
WELCOME_COMMENT = "[Ver campaña en AWS Pinpoint]"

# The ten welcome steps: id, position, name (feeds the batch token, so byte-exact), template,
# days since activation, subscription allow and deny lists, plan-code allow and deny lists,
# and the plan whose holders are left out.
DEFAULT_SEGMENTS = [
    ("a1", 1, "1 de 7 segmentoA", "plantilla_segmentoA", 1, None, ["FIDE", "UNIV", "CORTESIA"], None, None, None),
    ("b1", 2, "1 de 7 segmentoB", "plantilla_segmentoB1", 1, ["FIDELIZACION"], None, None, None, None),
    ("b2a", 3, "2 de 7 segmentoB (tipo 1)", "plantilla_segmentoB2_tipo1", 2, None, ["UNIV"], ["DIGITAL_SIN_CLUB"], None, None),
    ("b2b", 4, "2 de 7 segmentoB (tipo 2)", "plantilla_segmentoB2_tipo2", 2, None, ["UNIV"], ["DIGITAL_CON_CLUB"], None, "DIGITAL_IMPRESO"),
    ("b2c", 5, "2 de 7 segmentoB (tipo 3)", "plantilla_segmentoB2_tipo3", 2, None, ["UNIV"], ["DIGITAL_CLUB_IMPRESO"], None, None),
    ("b3", 6, "3 de 7 segmentoB", "plantilla_segmentoB3", 3, None, ["UNIV"], None, None, None),
    ("b4", 7, "4 de 7 segmentoB", "plantilla_segmentoB4", 4, None, ["UNIV"], None, None, None),
    ("b5", 8, "5 de 7 segmentoB (condición especial)", "plantilla_segmentoB5", 5, None, ["UNIV"], None, ["PLAN_DIGITAL_SIN_CLUB"], None),
    ("b6", 9, "6 de 7 segmentoB", "plantilla_segmentoB6", 12, None, ["UNIV"], None, None, None),
    ("b7", 10, "7 de 7 segmentoB", "plantilla_segmentoB7", 19, None, ["UNIV"], None, None, None),
]

DEFAULT_PROJECT = "project-1"


def default_catalog(spark: SparkSession, project_id: str = DEFAULT_PROJECT, id_prefix: str = "") -> DataFrame:
    """The ten welcome steps as a catalog DataFrame, with placeholder service ids.

    ``id_prefix`` keeps the segment and campaign ids of several brands apart.
    """
    rows = [
        (sid, pos, name, project_id, f"{id_prefix}segment-{sid}", f"{id_prefix}campaign-{sid}", tpl, days, s_in, s_out, p_in, p_out, excl)
        for sid, pos, name, tpl, days, s_in, s_out, p_in, p_out, excl in DEFAULT_SEGMENTS
    ]
    return local_frame(spark, rows, schemas.SEGMENT_CATALOG)


def list_rule(value: Column, allow: Column, deny: Column) -> Column:
    """A value passes when it is in ``allow`` (if set) and not in ``deny`` (if set).

    A NULL rule is no constraint; a NULL value fails any rule that is set.
    """
    ok_allow = allow.isNull() | F.coalesce(F.array_contains(allow, value), F.lit(False))
    ok_deny = deny.isNull() | F.coalesce(~F.array_contains(deny, value), F.lit(False))
    return ok_allow & ok_deny


def subscription_rule(value: Column | str = "subscription_type") -> Column:
    """The catalog row's subscription-type rule applied to ``value``."""
    v = F.col(value) if isinstance(value, str) else value
    return list_rule(v, F.col("subscription_in"), F.col("subscription_not_in"))


def product_rule(value: Column | str = "product_code") -> Column:
    """The catalog row's plan-code rule applied to ``value``, judged line by line."""
    v = F.col(value) if isinstance(value, str) else value
    return list_rule(v, F.col("product_in"), F.col("product_not_in"))


def seed_recipients(seeds: DataFrame) -> DataFrame:
    """Fallback recipients as audience rows: address cleaned and lower-cased, name kept as is.

    NULL addresses and names become ''. No '; ' is added to seed greetings.
    """
    return seeds.select(
        export_clean("email", lower=True).alias("email"),
        F.coalesce(F.col("name"), F.lit("")).alias("greeting"),
        F.lit(True).alias("is_seed"),
    )


class CatalogError(ValueError):
    """A segment catalog that cannot drive a run."""


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Check a catalog before it drives a run and return it unchanged.

    Segment ids and positions must be unique and present, day offsets non-negative and
    segment names non-empty (they feed the batch token). The catalog is a few rows, so the
    checks read it on the driver.
    """
    missing = [f.name for f in schemas.SEGMENT_CATALOG.fields if f.name not in catalog.columns]
    if missing:
        raise CatalogError(f"catalog lacks columns {missing}")
    rows = catalog.select("segment_id", "position", "segment_name", "day_offset").collect()
    ids = [r.segment_id for r in rows]
    positions = [r.position for r in rows]
    problems = []
    if None in ids or len(set(ids)) != len(ids):
        problems.append("segment ids must be present and unique")
    if None in positions or len(set(positions)) != len(positions):
        problems.append("positions must be present and unique")
    if any(r.day_offset is None or r.day_offset < 0 for r in rows):
        problems.append("day offsets must be present and non-negative")
    if any(not r.segment_name for r in rows):
        problems.append("segment names must be non-empty")
    if problems:
        raise CatalogError("; ".join(problems))
    return catalog
