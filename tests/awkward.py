"""Small random inputs with duplicate keys, one skewed key, and null or malformed values.

All names and all corrupted text are synthetic test data.
"""

import random
from datetime import date, timedelta

from gridstar.sources.schemas import NUMBER, SCHEMAS, TEXT

EDGE_CASE_STRINGS = '| |\\N|a\\Nb|nan|say "no", twice|two\nlines|dos\r\nline|\r|<&amp;>|_x0041_|\x01|ﬁn|😀'.split(
    "|"
)
EDGE_CASE_TIMES = (
    "TBC|2019-02-30|2019-03-10 10:00:00|2019-03-10T25:00:00|2019-03-10\n|2099-12-31|1950-05-13|"
    "2018-11-04|2018-11-04T00:30:00Z|2019-03-10Z|2019-3-1"
).split("|")
EDGE_CASE_NUMBERS = (
    f"4.0|4.5| 7 |+3|-0|1e3|DSQ|181,250|1.|.5|1\n|٣|{'1' * 18}|{'1' * 19}|01|1.0".split(
        "|"
    )
)
EDGE_CASE_DURATIONS = (
    "+1 Lap|1:27.452|+1:02:03.400|12.5+|+ 1 : 2.5 |+0.0000005|+0.0000004999999999999|+1234567|"
    "999999:999999:999999.9999999|100:00:00|++5|+5.|+5\n|0:0:0|+"
).split("|")
EDGE_CASE_MONTHS = "2005-13|2005-00|2005-1|03/2007|2005-03-01| 2005-03|1999-12|2024-01|2005-03\n".split(
    "|"
)
EDGE_CASES_BY_COLUMN = {
    **dict.fromkeys(["race_date", "scheduled", "scheduled_end"], EDGE_CASE_TIMES),
    **dict.fromkeys(
        ["finish_position", "fastest_lap", "fastest_lap_speed"], EDGE_CASE_NUMBERS
    ),
    "race_time": EDGE_CASE_DURATIONS,
    "points_month": EDGE_CASE_MONTHS,
    "description": ["race", "Race ", "Race"],
    "team_key": ["ev:team:none", "x0099y7", "ev:team:" + "9" * 19],
}
NON_NULL_COLUMNS = {
    "row_no",
    "drop_date",
    "race_id",
    "driver_id",
    "constructor_id",
    "series_code",
    "performance_key",
}

TEAM_NAMES = [
    "Zorvane Works",
    "Zorvane Works",
    "Équipe Belmor",
    'Tal, "Ltd."',
    " Spaced ",
    "Aldrevo",
    "Rev",
]
DRIVER_NAMES = [
    "Núñez, Ana",
    "O'Dal, Bo",
    "Мирон, Лев",
    "Vek, Cy",
    "Vek, Cy",
    "Orr, Di",
    "Ulm, Ed",
    "Yar, Flo",
]
DRIVER_NAME_VARIANTS = [
    "Nunez, Ana",
    "Núñez, Ana",
    "BO O DAL",
    "лев мирон",
    "Orr, D.",
]
NUM_RACES = 60


def generate_edge_case_inputs(seed: int) -> dict[str, list[dict]]:
    """Return the rows of each input, keyed by table name. A row may have fields that are not in the table's schema."""
    generator = _RaceDataGenerator(random.Random(seed))
    generator.add_registers()
    for race_no in range(NUM_RACES):
        generator.add_race(race_no)
    generator.add_corrections()
    return {
        name: generator.spoiled(name) for name, rows in generator.tables.items() if rows
    }


class _RaceDataGenerator:
    """Generates matching race data for both source feeds and the stored facts."""

    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice
        self.between = rng.randint
        self.tables = {name: [] for name in SCHEMAS}

    def add(self, table: str, defaults: dict | None = None, **values) -> None:
        self.tables[table].append({**(defaults or {}), **values})

    def add_registers(self) -> None:
        defaults = {"nationality": "Balbevia", "url": "x", "constructor_ref": "x"}
        for i, name in enumerate(
            [
                *TEAM_NAMES,
                "rev",
                "New A",
                "New B",
                "New A",
                "Jorvalle",
                "New C",
                "New D",
                "New E",
            ]
        ):
            self.add(
                "constructors",
                defaults,
                constructor_id=90 - 7 * i,
                constructor_name=name,
            )
        for i in range(32):
            surname, forename = DRIVER_NAMES[i % 8].split(", ")
            self.add("drivers", driver_id=i - 3, surname=surname, forename=forename)
        for year in range(2005, 2024):
            start = f"{year}-03-01T08:00:00+09:00"
            end = f"{year + year % 2}-01-01T00:30:00-03:00"
            self.add(
                "seasons",
                season_key=f"s{year}",
                description=f"Season {year}",
                scheduled=start,
                scheduled_end=end,
            )

    def add_corrections(self) -> None:
        for _ in range(300):
            month = f"{self.pick([2005, 2007, 2012, 2019, 2021, 2022, 2023])}-{self.between(1, 12):02d}"
            team = self.pick([*TEAM_NAMES, "Typo"])
            points = self.between(0, 40) / 2
            self.add(
                "points_corrections",
                team_name=team,
                series_code="A",
                points_month=month,
                points=points,
            )

    def add_race(self, race_no: int) -> None:
        race_date = date(
            self.pick([2007, 2012, 2018, 2019, 2019, 2021]),
            self.between(2, 11),
            self.pick([1, 2, 4, 15]),
        )
        venue = race_no % 7
        keys = dict(
            race_key=f"r{race_no}",
            season_key=f"s{race_date.year}",
            venue_key=f"v{venue}",
            race_id=500 - race_no,
        )
        keys["series_code"] = self.pick("AAB")
        start = f"{race_date - timedelta(2)}{self.pick(['', 'T09:30:00', 'T23:00:00-07:00'])}"
        self.add(
            "races",
            keys,
            race_date=str(race_date + timedelta(self.pick([0, 0, 0, 0, 1, 2, -3]))),
        )
        self.add("season_races", keys, scheduled=start, scheduled_end=str(race_date))
        self.add(
            "race_venues",
            keys,
            venue_name=f"venue_name {venue}",
            city=f"city {venue}",
            country=f"country {venue % 3}",
            country_code=f"X{venue % 3}",
            coordinates="1,2",
            venue_length=float(self.between(3000, 7000)),
            **{
                name: self.between(3, 70)
                for name in ("curves_left", "curves_right", "laps")
            },
        )
        for session_type in ("Practice", "Race"):
            weather = {
                name: self.between(10, 60)
                for name in ("air_temperature", "track_temperature", "humidity")
            }
            session = dict(
                keys,
                event_key=f"e{race_no}{session_type}",
                description=session_type,
                status=self.pick(["Finished", "Out"]),
            )
            times = {
                "scheduled": f"{race_date}T00:10:00+12:00",
                "scheduled_end": f"{race_date}T16:00:00Z",
            }
            self.add(
                "race_sessions",
                session,
                **weather,
                **times,
                weather=self.pick(["sunny", "wet"]),
            )
            for position, driver_no in enumerate(self.chance.sample(range(8), 8), 1):
                self.add_car(session, position, driver_no, era=race_no % 3)

    def add_car(self, session: dict, position: int, driver_no: int, era: int) -> None:
        """Add a session entry and, for a race, its result, team and stored fact. Driver keys and IDs vary by era."""
        team = self.pick([0, driver_no % len(TEAM_NAMES)])
        entry = dict(
            session,
            team_key=f"ev:team:{team}",
            driver_key=f"d{driver_no}-{era}",
            grid=max(0, position + self.between(-2, 2)),
            laps=self.between(50, 52),
            pitstop_count=self.between(0, 3),
            fastest_lap_time=f"1:{self.between(100, 400)}",
            points=self.pick([8.0, 4.0]) / position,
        )
        name = (
            self.pick(DRIVER_NAME_VARIANTS)
            if self.chance.random() < 0.2
            else DRIVER_NAMES[driver_no]
        )
        driver_attrs = dict(
            driver_gender="fm"[driver_no % 2],
            driver_nationality=f"N{driver_no % 3}",
            driver_country_code="X",
        )
        self.add(
            "session_entries",
            entry,
            driver_name=name,
            finish_position=position,
            **driver_attrs,
        )
        if session["description"] != "Race":
            return
        driver_id = driver_no + 8 * self.pick([era] * 30 + [3]) - 3
        speed, entry["fastest_lap"] = self.between(1500, 1520) / 8, str(
            self.between(1, 4)
        )
        race_time = (
            f"1:{self.between(10, 59)}:07.003"
            if position == 1
            else f"+{position * 11}.{self.between(0, 999)}"
        )
        self.add(
            "race_results",
            entry,
            driver_id=driver_id,
            constructor_id=90 - 7 * self.pick([team] * 9 + [8, 99]),
            finish_position=str(self.pick([position] * 9 + [1])),
            laps=self.pick([entry["laps"], 51]),
            race_time=race_time,
            fastest_lap_speed=str(speed),
        )
        team_attrs = dict(
            team_gender="mixed",
            team_nationality=f"N{team % 2}",
            team_country_code=f"X{team % 2}",
        )
        self.add("race_teams", entry, team_name=TEAM_NAMES[team], **team_attrs)
        self.add(
            "stored_facts",
            entry,
            performance_key=f"{entry['race_key']}d{driver_no}",
            final_position=position + 3 * (team == 0),
            grid_position=entry["grid"],
            total_laps=entry["laps"],
            total_race_time=race_time,
            fastest_lap_speed=speed,
        )

    def spoiled(self, table: str) -> list[dict]:
        """Return the table's rows with some duplicates, some corrupted values, and ``row_no`` out of physical order."""
        rows, dirty_rows = self.tables[table], []
        if table not in ("constructors", "drivers"):
            rows = rows + self.chance.sample(rows, len(rows) // 6)
        for row_no, row in zip(
            self.chance.sample(range(10 * len(rows)), len(rows)), rows
        ):
            row = {
                **row,
                "row_no": row_no,
                "drop_date": date(2020, 1, 1) + timedelta(self.between(0, 8)),
            }
            for column in SCHEMAS[table]:
                edge_cases = (
                    EDGE_CASES_BY_COLUMN.get(column.name, [])
                    if column.dataType == TEXT
                    else []
                )
                corruption_rate = (
                    0.1
                    if edge_cases and table not in ("stored_facts", "seasons")
                    else 0.02
                )
                if (
                    column.name not in NON_NULL_COLUMNS
                    and self.chance.random() < corruption_rate
                ):
                    bad_values = {
                        TEXT: EDGE_CASE_STRINGS + edge_cases * 2,
                        NUMBER: [float("nan")],
                    }.get(column.dataType)
                    row[column.name] = (
                        self.pick(bad_values)
                        if bad_values and self.chance.random() < 0.75
                        else None
                    )
            dirty_rows.append(row)
        return dirty_rows
