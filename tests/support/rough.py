"""Generate dirty source tables from low-cardinality value sets, so that edge cases occur frequently.

Keys are skewed: the person, stay and facility columns each have a hot key covering a third of the stints.
Timestamps fall on thresholds and cutoffs, one microsecond either side of them, and in the daylight saving gap.
"""

from __future__ import annotations

import random
import uuid
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

from custodymart.functions.keys import OFFICE_NAMESPACE
from tests.support.spark import write_tables

ANCHOR_DATES = [
    datetime(*day)
    for day in (
        (2024, 2, 27),
        (2024, 12, 30),
        (2025, 3, 8),
        (2025, 6, 21),
        (2025, 12, 28),
    )
]
RELEASE_DATES = [
    datetime(2025, 2, 1),
    datetime(2025, 7, 1),
    datetime(2025, 10, 1, 6),
    datetime(2026, 1, 1),
]
HOURS_HELD = [-3, 0, 1, 2, 2, 4, 6, 10, 12, 12, 24, 48, 72, 72, 168, 720]
FACILITY_CODES = [
    "BHOLD",
    "bhold",
    " BHOLD",
    "BHOLD ",
    "CHOLD",
    "ÉHOLD",
    "DHOLD",
    "HOLDJAIL",
    "JAIL",
    "jail",
    "CAMP",
    "",
]
HOLD_ROOM_NAMES = [
    "NORTH PORT HOLD",
    "Port-Elm (hold)",
    "PORT 9 ELM",
    "Peña hold",
    "",
    "elm",
]
CITIES = ["North Port", "PORT", "port elm", "Elm", "Peña", "--", ""]
STREETS = [
    "1 Elm St",
    "1 Elm  St",
    "1 ELM ST",
    "11 Elm St",
    "1 Élm St",
    "2 Oak Rd",
    "2 Oka Rd",
    "3 Ash Way",
    "4 Ash",
]
OFFENSE_CODES = ["0101", "101", " 101 ", "7", "9999", "12345", "x1", "", "  "]


class RandomValueGenerator(random.Random):
    def maybe(self, values, nulls: float = 0.08):
        return None if self.random() < nulls else self.choice(values)

    def key(self, prefix: str, cardinality: int, hot: float = 1 / 3) -> str | None:
        return (
            f"{prefix}!"
            if self.random() < hot
            else self.maybe([f"{prefix}{n}" for n in range(cardinality)] + [" "])
        )

    def code(self) -> str | None:
        return "AHOLD" if self.random() < 1 / 3 else self.maybe(FACILITY_CODES)

    def moment(self) -> datetime:
        return self.choice(ANCHOR_DATES) + timedelta(hours=2 * self.randrange(50))

    def nudge(self) -> timedelta:
        return timedelta(microseconds=self.choice([-1, 0, 0, 0, 0, 1]))

    def address(self) -> str | None:
        return self.maybe(
            [
                f"{street}, Port, QA {zip_code}"
                for street in STREETS
                for zip_code in range(5)
            ]
            + ["", " "]
        )

    def degrees(self) -> float | None:
        return self.maybe(
            [nan, 0.0, 200.0, *(self.uniform(-90, 90) for _ in range(6))], nulls=0.25
        )


def write_dirty_tables(output_dir: Path, seed: int = 7) -> str:
    rng = RandomValueGenerator(seed)
    stints = [_generate_stint(rng) for _ in range(700)]
    stints += [
        row | {"published_at": rng.choice(RELEASE_DATES)}
        for row in rng.sample(stints, 80)
    ]
    stints += [
        row | {"stint_id": rng.key("s", 600)} for row in rng.sample(stints, 40)
    ] + rng.sample(stints, 40)
    offices = [_generate_office(rng) for _ in range(80)]
    office_ids = [_compute_office_id(office) for office in offices[:12]] + ["unknown"]
    return write_tables(
        output_dir,
        detention_stints=stints,
        arrests=[_generate_arrest(rng, arrest_id) for arrest_id in range(300)],
        detainers=[_generate_detainer(rng, detainer_id) for detainer_id in range(200)],
        facility_population=[_generate_population_report(rng) for _ in range(900)],
        offices=offices + offices[:5],
        gazetteer=[
            {
                "address_full": rng.address(),
                "latitude": rng.degrees(),
                "longitude": rng.degrees(),
            }
            for _ in range(60)
        ],
        holdroom_office_xwalk=[
            {
                "holdroom_detention_facility_code": rng.maybe(
                    ["AHOLD", "BHOLD", "bhold", "CHOLD", "ZHOLD"]
                )
            }
            | {"office_id": rng.maybe(office_ids)}
            for _ in range(12)
        ],
        holdroom_research=[_generate_research_record(rng) for _ in range(14)],
        offense_codes=[
            {"code": rng.maybe(OFFENSE_CODES), "category": rng.maybe("AbC", 0.3)}
            for _ in range(12)
        ],
        facility_locations=[
            {
                "detention_facility_code": rng.code(),
                "latitude": rng.degrees(),
                "longitude": rng.degrees(),
            }
            for _ in range(40)
        ],
    )


def _generate_stint(rng: RandomValueGenerator) -> dict:
    book_in = rng.moment()
    return {
        "stint_id": rng.key("s", 600, hot=0.05),
        "stay_id": rng.key("y", 150),
        "unique_identifier": rng.key("p", 60),
        "book_in_date_time": rng.maybe([book_in]),
        "book_out_date_time": rng.maybe(
            [book_in + timedelta(hours=rng.choice(HOURS_HELD)) + rng.nudge()], 0.2
        ),
        "detention_facility_code": rng.code(),
        "state": rng.maybe(["QA", "QA", "QB"]),
        "bond_posted_date": rng.maybe([book_in.date()], 0.6),
        "bond_posted_amount": rng.maybe(
            [0.0, -5.0, nan, inf, *range(500, 9_000, 250)], 0.3
        ),
        "detention_release_reason": rng.maybe(
            ["Bonded", " bonded ", "BONDED", "Removed", "", "  "]
        ),
        "likely_duplicate": rng.maybe([False] * 9 + [True]),
        "detention_facility": rng.maybe(HOLD_ROOM_NAMES),
        "book_in_criminality": rng.maybe(
            ["1 None", " 1 None", "2 Pending", "3 Convicted"]
        ),
        "birth_year": rng.maybe(
            [1900, 1914, 1953, 1954, 1955, 1990, 2006, 2007, 2008, 2030]
        ),
        "final_order_yes_no": rng.maybe(["YES", "NO", "NO", "yes", "YES "]),
        "gender": rng.maybe(["Female", "Male", ""]),
        "citizenship_country": rng.maybe(["Alvoria", "alvoria", "Belmark"]),
        "most_serious_conviction_code": rng.maybe(OFFENSE_CODES),
        "published_at": rng.choice(
            RELEASE_DATES if book_in.year > 2024 else RELEASE_DATES[:-1]
        ),
    }


def _generate_arrest(rng: RandomValueGenerator, arrest_id: int) -> dict:
    return {
        "arrest_id": arrest_id,
        "unique_identifier": rng.key("p", 60),
        "apprehension_date_time": rng.maybe(
            [rng.moment() - timedelta(days=rng.choice([0, 0, 7])) + rng.nudge()]
        ),
        "apprehension_aor": rng.maybe(["North", " NORTH", "south ", "", " "]),
        "apprehension_criminality": rng.maybe(["1 None", " 1 None", "3 Convicted"]),
        "published_at": rng.choice(RELEASE_DATES),
    }


def _generate_detainer(rng: RandomValueGenerator, detainer_id: int) -> dict:
    raw_dates = [
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00",
        " 2024-02-29 ",
        "12/31/2024",
        "2025-02-29",
        "13/01/2024",
    ]
    raw_dates += [
        "2025-01-01 24:00:00",
        "2025-01-01 10:00",
        "1/2/2025",
        "2025-01-01\n",
        "pending",
        "",
        " ",
    ]
    return {
        "detainer_id": detainer_id,
        "unique_identifier": rng.key("p", 60),
        "prepare_date": rng.maybe(
            [rng.moment().date() - timedelta(days=rng.choice([0, 7, 90, 97]))]
        ),
        "jail_name": rng.maybe(["Elm  jail", "\xa0elm\tJail ", "Peña", " \n", ""]),
        "jail_state": rng.maybe(["QA", "QB"]),
        "most_serious_conviction_code": rng.maybe(OFFENSE_CODES),
        "lifted_text": rng.maybe(raw_dates),
    }


def _generate_population_report(rng: RandomValueGenerator) -> dict:
    return {
        "detention_facility_code": rng.code(),
        "population_date": rng.maybe(
            [date(2025, 11, 20) + timedelta(days=day) for day in range(50)]
        ),
        "n_detained": rng.maybe([-1, 0, 3, 5, 5, 8, 10, 15, 20, 400]),
    }


def _generate_office(rng: RandomValueGenerator) -> dict:
    return {
        "office_name": rng.maybe(
            [f"Office {i}" for i in range(8)] + ['A "quoted",\r\nname ', ""]
        ),
        "agency": rng.maybe(["ERO", "NA", "\\N"]),
        "field_office_name": rng.maybe(["Office 1", "Office 2", "Head office"], 0.2),
        "sub_office": rng.random() < 0.6,
        "address": rng.maybe(STREETS, 0.3),
        "city": rng.maybe(CITIES),
        "state": rng.maybe(["QA", "QB"]),
        "zip": rng.maybe(["00123", ""], 0.3),
        "address_full": rng.address(),
        "office_latitude": rng.degrees(),
        "office_longitude": rng.degrees(),
    }


def _compute_office_id(office: dict) -> str:
    key_parts = (
        "nan" if office[name] is None else office[name]
        for name in ("office_name", "city", "state")
    )
    return str(uuid.uuid5(OFFICE_NAMESPACE, "_".join(key_parts)))


def _generate_research_record(rng: RandomValueGenerator) -> dict:
    return {
        "holdroom_detention_facility_code": rng.code(),
        "address": rng.maybe(STREETS, 0.3),
        "address_city": rng.maybe(CITIES, 0.3),
        "address_state": rng.maybe(["QC"], 0.3),
        "address_zip": rng.maybe(["979", "00802"], 0.3),
    }
