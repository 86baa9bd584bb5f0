"""Edge cases on small tables built here. All names and addresses are made up for the tests.

Each case starts from one person who passes every filter and changes only what it tests.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortcast import catalog as cat
from cohortcast import schemas
from cohortcast.operators import audience as aud
from cohortcast.operators import campaigns as camp
from cohortcast.operators import ledger as led
from cohortcast.plans import daily
from cohortcast.sources.local import local_frame
from cohortcast.sources.tables import Sources
from cohortcast.sources.warehouse import Database

R = dt.date(2024, 1, 25)


def at(days_before: int, hour: int = 10, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    d = R - dt.timedelta(days=days_before)
    return dt.datetime(d.year, d.month, d.day, hour, minute, second, micro)


def make_sources(spark, contacts=None, subscribers=None, lines=None, orders=None, bounces=None) -> Sources:
    contacts = contacts if contacts is not None else [(1, "ana@x.com", "Y", "Y", "03")]
    subscribers = subscribers if subscribers is not None else [(1, "ana", "N")]
    lines = lines if lines is not None else [(100, 1, "PLAN PRODUCTO_MARCA", "DIGITAL_SIN_CLUB")]
    orders = orders if orders is not None else [(100, "CO", "ACTIVO", "NUEVO", "NORMAL", at(1))]
    bounces = bounces if bounces is not None else []
    return Sources(
        local_frame(spark, contacts, schemas.CONTACTS),
        local_frame(spark, subscribers, schemas.SUBSCRIBERS),
        local_frame(spark, lines, schemas.ORDER_LINES),
        local_frame(spark, orders, schemas.SUBSCRIPTION_ORDERS),
        local_frame(spark, [(b,) for b in bounces], schemas.HARD_BOUNCES),
    )


def audience(spark, src, run_date=R):
    rows = aud.all_segments(src, cat.default_catalog(spark), run_date).collect()
    return sorted((r.segment_id, r.email, r.greeting) for r in rows)


def segments(spark, src, run_date=R):
    return sorted({s for s, _, _ in audience(spark, src, run_date)})


def test_baseline_person_is_in_a1(spark):
    assert audience(spark, make_sources(spark)) == [("a1", "ana@x.com", "Ana; ")]


@pytest.mark.parametrize("email,kept", [("", False), (None, False), ("no-at-sign", False), ("@", True)])
def test_email_shape(spark, email, kept):
    src = make_sources(spark, contacts=[(1, email, "Y", "Y", "03")])
    assert (segments(spark, src) == ["a1"]) is kept


@pytest.mark.parametrize(
    "when,kept",
    [(at(1, 0, 0, 0), True), (at(1, 23, 59, 59, 999999), True), (at(0, 0, 0, 0), False)],
)
def test_day_boundary(spark, when, kept):
    src = make_sources(spark, orders=[(100, "CO", "ACTIVO", "NUEVO", "NORMAL", when)])
    assert ("a1" in segments(spark, src)) is kept


@pytest.mark.parametrize("days", [6, 20])
def test_gap_days_reach_no_step(spark, days):
    src = make_sources(spark, orders=[(100, "CO", "ACTIVO", "NUEVO", "NORMAL", at(days))])
    assert segments(spark, src) == []


def test_gift_line_selects_only_its_recipient(spark):
    src = make_sources(
        spark,
        contacts=[(1, "buyer@x.com", "Y", "Y", "03"), (2, "gift@x.com", "Y", "Y", "03")],
        subscribers=[(1, "buyer", "N"), (2, "gift", "N")],
        lines=[(100, 2, "PRODUCTO_MARCA", "DIGITAL_SIN_CLUB")],
    )
    assert [e for _, e, _ in audience(spark, src)] == ["gift@x.com"]


def test_fan_out_gives_one_row(spark):
    lines = [(100, 1, "PRODUCTO_MARCA", "DIGITAL_SIN_CLUB")] * 3
    assert audience(spark, make_sources(spark, lines=lines)) == [("a1", "ana@x.com", "Ana; ")]


def test_null_subscription_type_reaches_no_step(spark):
    src = make_sources(spark, orders=[(100, "CO", "ACTIVO", "NUEVO", None, at(1))])
    assert segments(spark, src) == []


def test_null_code_in_b3_not_b5(spark):
    day3 = make_sources(spark, lines=[(100, 1, "PRODUCTO_MARCA", None)], orders=[(100, "CO", "ACTIVO", "NUEVO", "NORMAL", at(3))])
    day5 = make_sources(spark, lines=[(100, 1, "PRODUCTO_MARCA", None)], orders=[(100, "CO", "ACTIVO", "NUEVO", "NORMAL", at(5))])
    assert segments(spark, day3) == ["b3"]
    assert segments(spark, day5) == []


def test_mixed_lines_day5_in_b5(spark):
    lines = [(100, 1, "PRODUCTO_MARCA", "PLAN_DIGITAL_SIN_CLUB"), (100, 1, "PRODUCTO_MARCA", "REVISTA")]
    src = make_sources(spark, lines=lines, orders=[(100, "CO", "ACTIVO", "NUEVO", "NORMAL", at(5))])
    assert segments(spark, src) == ["b5"]


def test_null_bounce_destination_empties_every_step(spark):
    assert segments(spark, make_sources(spark, bounces=[None])) == []


def test_bounce_compared_as_stored(spark):
    contacts = [(1, "A@X.com", "Y", "Y", "03")]
    assert segments(spark, make_sources(spark, contacts=contacts, bounces=["a@x.com"])) == []
    assert segments(spark, make_sources(spark, contacts=contacts, bounces=["A@X.com"])) == ["a1"]


@pytest.mark.parametrize("email,excluded", [("a@x.com", True), ("A@x.com", False)])
def test_plan_exclusion_compares_raw_address(spark, email, excluded):
    src = make_sources(
        spark,
        contacts=[(1, email, "Y", "Y", "03")],
        lines=[(100, 1, "PRODUCTO_MARCA", "DIGITAL_CON_CLUB"), (101, 1, "PRODUCTO_MARCA", "DIGITAL_IMPRESO")],
        orders=[(100, "CO", "ACTIVO", "NUEVO", "NORMAL", at(2)), (101, "CO", "ACTIVO", "NUEVO", "NORMAL", at(2))],
    )
    assert ("b2b" in segments(spark, src)) is not excluded


def test_two_raw_names_give_two_equal_rows(spark):
    src = make_sources(spark, subscribers=[(1, "ANA", "N"), (1, "ana", "N")])
    assert audience(spark, src) == [("a1", "ana@x.com", "Ana; "), ("a1", "ana@x.com", "Ana; ")]


def test_empty_and_null_names(spark):
    empty = audience(spark, make_sources(spark, subscribers=[(1, "", "N")]))
    null = audience(spark, make_sources(spark, subscribers=[(1, None, "N")]))
    assert empty == [("a1", "ana@x.com", "")] and null == [("a1", "ana@x.com", None)]
    final = aud.final_audience(make_sources(spark, subscribers=[(1, None, "N")]), cat.default_catalog(spark),
                               local_frame(spark, [], schemas.SEED_RECIPIENTS), [R])
    ends = camp.endpoint_rows(final, cat.default_catalog(spark)).collect()
    assert [r.greeting for r in ends] == [""]


@pytest.mark.parametrize("product,kept", [("PRODUCTO-MARCA", True), ("producto_marca", False)])
def test_product_pattern(spark, product, kept):
    src = make_sources(spark, lines=[(100, 1, product, "DIGITAL_SIN_CLUB")])
    assert (segments(spark, src) == ["a1"]) is kept


def test_fidelizacion_is_in_a1_and_b1(spark):
    src = make_sources(spark, orders=[(100, "CO", "ACTIVO", "NUEVO", "FIDELIZACION", at(1))])
    assert segments(spark, src) == ["a1", "b1"]


def test_leading_tab_not_suppressed_and_exported_clean(spark):
    src = make_sources(spark, contacts=[(1, "\tana@x.com", "Y", "Y", "03")], bounces=["ana@x.com"])
    c = cat.default_catalog(spark)
    final = aud.final_audience(src, c, local_frame(spark, [], schemas.SEED_RECIPIENTS), [R])
    rows = camp.endpoint_rows(final, c).where(F.col("segment_id") == "a1").collect()
    assert [r.address for r in rows] == ["ana@x.com"]


def test_seed_fallback_and_pause(spark):
    c = cat.default_catalog(spark)
    src = make_sources(spark)
    seeds = local_frame(spark, [(" Seed@Example.com ", "Seed User")], schemas.SEED_RECIPIENTS)
    final = aud.final_audience(src, c, seeds, [R])
    by_seg = {(r.segment_id, r.is_seed) for r in final.collect()}
    assert ("a1", False) in by_seg and ("b7", True) in by_seg and ("a1", True) not in by_seg
    seed_row = final.where(F.col("segment_id") == "b7").collect()[0]
    assert (seed_row.email, seed_row.greeting) == ("seed@example.com", "Seed User")
    as_of = dt.datetime(2024, 1, 25, 5, 16)
    plan = {r.segment_id: r for r in camp.campaign_plan(camp.sizes_of_final(final, c, [R]), c, as_of).collect()}
    assert not plan["b7"].is_paused and plan["b7"].schedule.start_time == "2024-01-25T15:00:00.000Z"
    no_seeds = aud.final_audience(src, c, local_frame(spark, [], schemas.SEED_RECIPIENTS), [R])
    paused = {r.segment_id: r for r in camp.campaign_plan(camp.sizes_of_final(no_seeds, c, [R]), c, as_of).collect()}
    assert paused["b7"].is_paused and paused["b7"].schedule is None and paused["b7"].template is None
    assert not paused["a1"].is_paused and paused["a1"].schedule.timezone == "UTC-03"


def test_csv_round_trip_keeps_quotes_commas_newlines(spark):
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    c = cat.default_catalog(spark)
    names = ['ana "la" pérez', "josé, hijo", "línea\nnueva", "  espacios  "]
    src = make_sources(
        spark,
        contacts=[(i, f"p{i}@x.com", "Y", "Y", "03") for i in range(len(names))],
        subscribers=[(i, n, "N") for i, n in enumerate(names)],
        lines=[(100 + i, i, "PRODUCTO_MARCA", "X") for i in range(len(names))],
        orders=[(100 + i, "CO", "ACTIVO", "NUEVO", "NORMAL", at(1)) for i in range(len(names))],
    )
    final = aud.final_audience(src, c, local_frame(spark, [], schemas.SEED_RECIPIENTS), [R])
    ends = camp.endpoint_rows(final, c)
    table = camp.export_table(Database(spark, out))
    camp.export_endpoints(ends, table, camp.batch_slots(c, [R]))
    back = camp.read_exports(table.read(), c)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ends.collect()))
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(f"{out}/exports") for f in fs if f.endswith(".csv")]
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        text = fh.read()
    assert text.startswith('"ChannelType","Address","OptOut","Attributes.md5","Attributes.nombre","Attributes.incluirEnEnvio"\n')
    assert '"Ana ""La"" Pérez;"' in text


def test_import_twice_leaves_registry_unchanged(spark):
    out = tempfile.mkdtemp(prefix="reg-", dir="/tmp")
    c = cat.default_catalog(spark)
    final = aud.final_audience(make_sources(spark), c, local_frame(spark, [], schemas.SEED_RECIPIENTS), [R])
    table = camp.export_table(Database(spark, out))
    camp.export_endpoints(camp.endpoint_rows(final, c), table, camp.batch_slots(c, [R]))
    registry = camp.registry_table(Database(spark, out))
    first = sorted(map(tuple, camp.import_endpoints(camp.read_exports(table.read(), c), registry).collect()))
    second = sorted(map(tuple, camp.import_endpoints(camp.read_exports(table.read(), c), registry).collect()))
    assert first == second and len(first) == 1


def _ledger(spark, rows):
    return local_frame(spark, rows, schemas.RUN_LEDGER)


def test_duplicate_ledger_rows_latest_read_all_updated(spark):
    job = cat.WELCOME_JOB
    lg = _ledger(spark, [
        (job, "NodeJS", dt.datetime(2024, 1, 20, 5, 16), "00:01:00", "Diaria", None, None),
        (job, "Python", dt.datetime(2024, 1, 22, 5, 16), "00:02:00", "Semanal", None, None),
        ("Otro", "SQL", dt.datetime(2024, 1, 21), "00:03:00", "Diaria", None, "x"),
    ])
    assert led.ledger_lookup(lg, [job]).collect()[0].last_run_at == dt.datetime(2024, 1, 22, 5, 16)
    start, end = dt.datetime(2024, 1, 25, 5, 16), dt.datetime(2024, 1, 25, 5, 17, 1, 250000)
    new = led.upsert_ledger(lg, start, end).collect()
    mine = sorted((r.language, r.frequency, r.last_run_at, r.elapsed, r.next_run_at) for r in new if r.job_name == job)
    assert mine == [
        ("NodeJS", "Diaria", end, "00:01:01", dt.datetime(2024, 1, 26, 5, 16)),
        ("Python", "Semanal", end, "00:01:01", dt.datetime(2024, 1, 26, 5, 16)),
    ]
    assert [r.comment for r in new if r.job_name == "Otro"] == ["x"]
    inserted = led.upsert_ledger(_ledger(spark, []), start, end).collect()
    assert [(r.job_name, r.language, r.frequency, r.comment) for r in inserted] == [
        (job, cat.WELCOME_LANGUAGE, cat.WELCOME_FREQUENCY, cat.WELCOME_COMMENT)
    ]


@pytest.mark.parametrize(
    "last,fresh,due",
    [
        (dt.datetime(2024, 1, 25, 1, 0), True, False),
        (dt.datetime(2024, 1, 24, 23, 59, 59, 999999), False, True),
        (None, False, True),
        ("missing", False, True),
    ],
)
def test_gates(spark, last, fresh, due):
    rows = [] if last == "missing" else [
        (cat.UPSTREAM_JOB, None, last, None, None, None, None),
        (cat.WELCOME_JOB, None, last, None, None, None, None),
    ]
    lg = _ledger(spark, rows)
    as_of = dt.datetime(2024, 1, 25, 5, 16)
    assert led.upstream_gate(lg, as_of).collect()[0].is_fresh is fresh
    gate = led.once_a_day_gate(lg, as_of).collect()[0]
    assert gate.is_due is due and led.once_a_day_gate(lg, as_of, force=True).collect()[0].is_due


def test_second_run_same_day_refused_and_dry_run_writes_nothing(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    c = cat.default_catalog(spark)
    src = make_sources(spark)
    seeds = local_frame(spark, [("seed@example.com", "Seed")], schemas.SEED_RECIPIENTS)
    lg = _ledger(spark, [(cat.UPSTREAM_JOB, None, dt.datetime(2024, 1, 25, 4, 0), None, None, None, None)])
    as_of = dt.datetime(2024, 1, 25, 5, 16)
    dry = daily.run_daily(spark, src, c, seeds, lg, as_of, out, dry_run=True)
    assert dry.ran and dry.endpoints.count() == 10 and os.listdir(out) == []
    first = daily.run_daily(spark, src, c, seeds, lg, as_of, out)
    assert first.ran and first.steps_done[-1] == "ledger" and first.endpoints.count() == 10
    again = daily.run_daily(spark, src, c, seeds, lg, dt.datetime(2024, 1, 25, 9, 0), out)
    assert not again.ran and again.endpoints.count() == 0
    forced = daily.run_daily(spark, src, c, seeds, lg, dt.datetime(2024, 1, 25, 9, 0), out, force=True)
    assert forced.ran
    outputs = daily.RunOutputs(spark, out)
    assert outputs.registry.read().count() == 10
    assert {r.segment_id for r in outputs.plan.read().collect()} == {s[0] for s in cat.DEFAULT_SEGMENTS}


def test_restart_replaces_partial_outputs(spark):
    out = tempfile.mkdtemp(prefix="restart-", dir="/tmp")
    c = cat.default_catalog(spark)
    src = make_sources(spark)
    seeds = local_frame(spark, [("seed@example.com", "Seed")], schemas.SEED_RECIPIENTS)
    lg = _ledger(spark, [(cat.UPSTREAM_JOB, None, dt.datetime(2024, 1, 25, 4, 0), None, None, None, None)])
    as_of = dt.datetime(2024, 1, 25, 5, 16)
    stopped = daily.run_daily(spark, src, c, seeds, lg, as_of, out, stop_after="import")
    assert stopped.steps_done == ["audience", "export", "import"]
    done = daily.run_daily(spark, src, c, seeds, lg, as_of, out)
    assert done.ran
    outputs = daily.RunOutputs(spark, out)
    reg = outputs.registry.read()
    assert reg.count() == 10 and reg.select("run_date", "segment_id").distinct().count() == 10
    assert outputs.audience.read().count() == 10
    assert outputs.ledger.read().where(F.col("job_name") == cat.WELCOME_JOB).count() == 1


def test_bounced_seed_is_reported(spark):
    from cohortcast.operators import reports

    seeds = local_frame(spark, [(" Seed@Example.com ", "Seed"), ("ok@example.com", None)], schemas.SEED_RECIPIENTS)
    bounces = local_frame(spark, [(" SEED@example.com",), ("seed@example.com",)], schemas.HARD_BOUNCES)
    rows = reports.seed_bounce_check(seeds, bounces).collect()
    assert [(r.email, r.greeting, r.bounced_as_stored, r.n_reports) for r in rows] == [("seed@example.com", "Seed", True, 2)]


def test_catalog_validation(spark):
    good = cat.default_catalog(spark)
    assert cat.validate_catalog(good) is good
    rows = [tuple(r) for r in good.collect()]
    twice = local_frame(spark, rows + [rows[0]], schemas.SEGMENT_CATALOG)
    with pytest.raises(cat.CatalogError, match="segment ids"):
        cat.validate_catalog(twice)
    negative = local_frame(spark, [rows[0][:7] + (-1,) + rows[0][8:]], schemas.SEGMENT_CATALOG)
    with pytest.raises(cat.CatalogError, match="day offsets"):
        cat.validate_catalog(negative)


def test_frozen_token_selects_both_days(spark, sf0001):
    from cohortcast.jobs import campaign_jobs

    as_of = dt.datetime(2024, 2, 6, 5, 16)
    frozen = campaign_jobs.segment_members(spark, sf0001, as_of=as_of, token_date=dt.date(2024, 2, 5))
    days = {r.endpoint_run_date for r in frozen.select("endpoint_run_date").distinct().collect()}
    assert days == {dt.date(2024, 2, 5), dt.date(2024, 2, 6)}
    fresh = campaign_jobs.segment_members(spark, sf0001, as_of=as_of)
    assert {r.endpoint_run_date for r in fresh.select("endpoint_run_date").distinct().collect()} == {dt.date(2024, 2, 6)}


def test_loop_replay_waits_for_upstream(spark):
    out = tempfile.mkdtemp(prefix="loop-", dir="/tmp")
    c = cat.default_catalog(spark)
    src = make_sources(spark)
    seeds = local_frame(spark, [("seed@example.com", "Seed")], schemas.SEED_RECIPIENTS)
    lg = _ledger(spark, [
        (cat.UPSTREAM_JOB, None, dt.datetime(2024, 1, 25, 4, 0), None, None, None, None),
        (cat.WELCOME_JOB, None, dt.datetime(2024, 1, 24, 5, 16), None, None, None, None),
    ])
    days = (dt.date(2024, 1, 24), dt.date(2024, 1, 26))
    checked = {r.run_date: (r.ran, r.n_endpoints) for r in daily.loop_replay(spark, src, c, seeds, lg, *days, out, check_upstream=True).collect()}
    assert checked == {dt.date(2024, 1, 24): (False, 0), dt.date(2024, 1, 25): (True, 10), dt.date(2024, 1, 26): (False, 0)}
    free = {r.run_date: r.ran for r in daily.loop_replay(spark, src, c, seeds, lg, *days, out).collect()}
    assert free == {dt.date(2024, 1, 24): False, dt.date(2024, 1, 25): True, dt.date(2024, 1, 26): True}
    final = daily.RunOutputs(spark, out).ledger.read().where(F.col("job_name") == cat.WELCOME_JOB).collect()
    assert [r.last_run_at for r in final] == [dt.datetime(2024, 1, 26, 5, 16)]


def test_export_can_spread_a_segment_over_files(spark, sf001):
    from cohortcast.operators import audience as aud_ops
    from cohortcast.sources import tables as tbl

    out = tempfile.mkdtemp(prefix="spread-", dir="/tmp")
    c = cat.default_catalog(spark)
    day = dt.date(2024, 2, 6)
    final = aud_ops.final_audience(tbl.load_sources(spark, sf001), c, tbl.load_seeds(spark, sf001), [day])
    ends = camp.endpoint_rows(final, c)
    table = camp.export_table(Database(spark, out))
    camp.export_endpoints(ends, table, camp.batch_slots(c, [day]), files_per_segment=3)
    files = camp.exported_files(table.read()).where(F.col("segment_id") == "a1").collect()
    assert 1 < len(files) <= 3 and sum(r.n_rows for r in files) == ends.where(F.col("segment_id") == "a1").count()
    assert sorted(map(tuple, camp.read_exports(table.read(), c).collect())) == sorted(map(tuple, ends.collect()))
