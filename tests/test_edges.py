"""Odd single values: addresses, e-mails, ties and shares."""

from __future__ import annotations

from autostar.functions.columns import is_integer_text, is_iso_date, share_pct, street_name, street_number
from autostar.operators.dimensions import ADDRESS, CONTACT, build_dimension
from autostar.operators.reports import ownership_tenure_by_manufacturer
from autostar.plans.star import build_star, open_star
from fixtures import records


def test_street_split(spark):
    df = spark.createDataFrame([(" Oak",), ("12 ",), ("PO BOX 7",), ("12 Oak St",)], "a string")
    got = [(r[0], r[1]) for r in df.select(street_number("a"), street_name("a")).collect()]
    assert got == [("", "Oak"), ("12", ""), ("PO", "BOX 7"), ("12", "Oak St")]


def test_unsplittable_and_missing_addresses_are_not_in_the_dimension(spark):
    # made-up address ids and addresses
    rows = [("A1", "RURAL"), ("A2", ""), ("A3", None), ("A4", " Oak"), ("A1", "5 Elm")]
    src = records(spark, rows, ("address_id", "full_address"))
    dim = {r.address_id: (r.street_number, r.street_name) for r in build_dimension(src, ADDRESS).collect()}
    assert dim == {"A1": ("5", "Elm"), "A4": ("", "Oak")}


def test_two_emails_are_two_contacts(spark):
    # made-up person id and e-mail addresses
    rows = [("P1", "a@x.test"), ("P1", "A@x.test"), ("P1", None), ("P1", None)]
    src = records(spark, rows, ("persistent_id", "email"))
    dim = build_dimension(src, CONTACT).orderBy("contact_key").collect()
    assert [(r.contact_key, r.email) for r in dim] == [(1, "A@x.test"), (2, "a@x.test"), (3, None)]


def test_share_rounds_half_up_from_exact_quotient(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 5)], "n long, t long")
    assert [r[0] for r in df.select(share_pct("n", "t")).collect()] == [14.38, 33.33, 66.67, 0.0]


def test_text_checks(spark):
    df = spark.createDataFrame(
        [("2021-02-30",), ("2021-02-28",), ("2021-2-3",), ("2021-02-28\n",), ("unknown",), ("",)], "d string"
    )
    assert [r[0] for r in df.select(is_iso_date("d")).collect()] == [False, True, False, False, False, False]
    ints = spark.createDataFrame([("2008",), ("-1",), (" 2008",), ("2008.0",), ("12\n",), ("",)], "y string")
    assert [r[0] for r in ints.select(is_integer_text("y")).collect()] == [True, True, False, False, False, False]


def test_eleven_tied_states_keep_first_ten(spark, tmp_path):
    from autostar.operators import reports
    from autostar.plans.star import build_star, open_star

    states = [f"S{i:02d}" for i in range(11)]
    rows = [
        (f"H{i}", f"P{i}", f"V{i}", "2000", f"A{i}", f"{i} Main St", s, "01001", "2020-01-01")
        for i, s in enumerate(reversed(states))
    ]
    cols = ("household_id", "persistent_id", "vin", "auto_year", "address_id", "full_address", "state",
            "fips_state_county_code", "first_seen_date")
    root = str(tmp_path / "star")
    build_star(spark, records(spark, rows, cols), root)
    top = [r.state for r in reports.top_states(open_star(spark, root)).collect()]
    assert top == states[:10]


def test_tenure_with_dates_before_the_year_1000(spark, tmp_path):
    columns = ("household_id", "persistent_id", "vin", "auto_year", "auto_manufacturer_code", "address_id", "full_address", "fips_state_county_code", "first_seen_date", "last_seen_date")
    source = records(spark, [("H", "P", "V", "2010", "L", "A", "1 Oak St", "48001", "0202-05-06", "0202-05-16")], columns)
    build_star(spark, source, str(tmp_path / "star"))
    (row,) = ownership_tenure_by_manufacturer(open_star(spark, str(tmp_path / "star"))).collect()
    assert (row.fact_rows, row.avg_tenure_days) == (1, 10.0)
