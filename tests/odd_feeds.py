"""Generators for edge-case tables that satisfy only the feeds' data contracts.

All names, logs and corrupted strings are synthetic test data.
"""

import random
from datetime import datetime, timedelta, timezone

from tests.support import write_tables

TEAMS = [
    "Alder Owls",
    "alder owls",
    "Birch, Bats",
    'The "Cedars"',
    "Żubry",
    "Ｚ side",
    "🏏 XI",
]
NAMES = [
    "Ann Lee",
    "Anne Lee",
    "ann lee",
    "Bo",
    "Émile Ng",
    "Emile Ng",
    "Ｚed",
    "🏏 Max",
    "C\\D",
]
NUMBERS = [
    *(
        "20",
        "20",
        "20",
        "150",
        "61",
        "7",
        "9.2",
        "19.5",
        "3.7",
        "0",
        " 12 ",
        "+7",
        "007",
        "-9.9",
    ),
    *(
        "5.",
        ".5",
        ".",
        "20.0",
        "-",
        "12*",
        "1e2",
        "1,000",
        "NaN",
        "2147483647",
        "2147483648",
    ),
    *("\t3\n", " 4", "٣", "20\n"),
]
DATES = [
    *(
        "12-03-2021",
        "13-03-2022",
        "14/03/2022",
        "15-03-2022",
        "29-02-2024",
        "2022-04-18",
    ),
    *("29-02-2023", "31/04/2022", "1-3-2022", "12-03/2022", "12-03-2022 x"),
    *("12-03-NA", "13-03-20é/"),
]
DISMISSAL_KINDS = [
    "caught",
    "bowled",
    "lbw",
    "stumped",
    "run out",
    "retired hurt",
    "caught and bowled",
    "x",
]
LOAD_TASK_TABLES = {
    "run_matches": "matches",
    "run_deliveries": "deliveries",
    "run_players": "players",
}
REPORT_TASKS = ["generate_report_email", "send_success_email", "send_failure_email"]
HEADERS = {
    "matches": "id,date,venue,method,player_id,result_margin,target_runs,target_overs",
    "deliveries": "match_id,inning,over,ball,batter,total_runs",
    "players": "player_id,name,average",
    "umpires": "name",
    "Matches": "id",
}
CELL_VALUES_BY_TYPE = [
    ["1", "-2", "+3", "007", ""],
    ["1", "2147483648", "-9223372036854775808"],
    ["1.5", " 2 ", ".5", "5.", "1e3", "9223372036854775808", "4"],
    ["true", "FALSE", '""'],
    ["2021-03-04", " 2020-02-29 ", '"2021-12-31"'],
    [
        "NA",
        '"a,b"',
        '"say ""hi"""',
        "2021-02-30",
        " true",
        "1",
        "é🏏",
        " ",
        "\t",
        "a\rb",
    ],
]
LOG_LINES = [
    "t INFO starting",
    "t WARN no ERROR here: none",
    "t ERROR Timeout: after 5 s",
    "t ERROR BadValue: cell 7",
    "t ERROR Not1Cause: digits",
    " ERROR Indented: no time",
    "\tat frame ERROR",
    "a b\rt ERROR AfterReturn: same line",
    "",
]


def write_edge_case_tables(data_dir, seed):
    """Write the edge-case tables to a data directory and return its path."""
    generator = _FeedGenerator(seed)
    task_runs = generator.task_runs()
    return write_tables(
        data_dir,
        matches_raw=generator.feed(generator.match, 400),
        deliveries_raw=generator.feed(generator.ball, 5000),
        players_raw=generator.feed(generator.player, 300),
        landing_files=generator.landing_files(),
        task_runs=task_runs,
        task_tables=[
            {"task_id": task, "table_name": table, "report_order": order}
            for order, (task, table) in enumerate(
                {**LOAD_TASK_TABLES, "run_extra": "üMPIRE list"}.items()
            )
        ],
        load_audit=generator.load_audit(),
        log_files=generator.log_files(task_runs),
    )


def write_skewed_tables(data_dir, seed, hot_rows):
    """Write skewed tables with ``hot_rows`` extra rows each for one match, one player and one file."""
    generator = _FeedGenerator(seed)
    deliveries = generator.feed(generator.ball, 3000)
    players = generator.feed(generator.player, 300)
    files = generator.landing_files()
    for row_id in range(10_000, 10_000 + hot_rows):
        metadata = {"record_id": row_id, "sent_at": generator.moment()}
        deliveries.append(
            metadata
            | generator.ball()
            | {"match_id": 1, "over": generator.randint(0, 150)}
        )
        players.append(metadata | generator.player() | {"player_id": 7})
        file_overrides = {
            "file_id": row_id,
            "landed_at": generator.moment(),
            "content": "name\nBo",
        }
        files.append(files[0] | file_overrides)
    hot_match = {
        "id": 1,
        "date": "01-02-2022",
        "target_runs": "150",
        "target_overs": "20",
    }
    return write_tables(
        data_dir,
        matches_raw=[
            *generator.feed(generator.match, 400),
            metadata | generator.match() | hot_match,
        ],
        deliveries_raw=deliveries,
        players_raw=players,
        landing_files=files,
    )


class _FeedGenerator(random.Random):
    def maybe(self, value, null_rate=0.06):
        return None if self.random() < null_rate else value

    def text(self, choices):
        value = self.choice(choices)
        dirty_values = [
            f" {value}",
            f"{value}  ",
            f"\t{value}",
            f"{value} ",
            f"{value}\r\nx",
        ]
        return (
            value
            if self.random() < 0.8
            else self.choice([*dirty_values, "", "  ", "NA", " NA", None])
        )

    def moment(self):
        """Return a UTC timestamp near New Year, coarse-grained to produce ties and exact boundary values."""
        new_year = datetime(self.choice([2022, 2023]), 1, 1, tzinfo=timezone.utc)
        microseconds = self.choice([0, 0, 0, 1, 120_000])
        return new_year + timedelta(
            minutes=self.randint(-30, 30), microseconds=microseconds
        )

    def feed(self, record_factory, count):
        records = [
            {"record_id": n, "sent_at": self.moment(), **record_factory()}
            for n in range(count)
        ]
        records += self.choices(records, k=count // 10)
        self.shuffle(records)
        return records

    def match(self):
        teams = [self.text(TEAMS), self.text(TEAMS)]
        return {
            "id": self.maybe(self.randint(-3, 220)),
            "season": self.text(["2020/21"]),
            "date": self.text(DATES[:6] * 3 + DATES),
            "city": self.text(["Oakby"]),
            "venue": self.text(["Oval, North", "Green"]),
            "match_type": self.text(["League", "League", "League", "Final"]),
            "team1": teams[0],
            "team2": teams[1],
            "toss_winner": self.choice(teams),
            "toss_decision": self.text(["bat", "field"]),
            "winner": self.choice([*teams, *teams, self.text(TEAMS)]),
            "result": self.text(
                ["runs", "runs", "wickets", "wickets", "tie", "no result", "Runs"]
            ),
            "result_margin": self.text(NUMBERS),
            "target_runs": self.text(NUMBERS[:6] * 8 + NUMBERS),
            "target_overs": self.text(NUMBERS[:3] * 12 + NUMBERS),
            "method": self.text(["D/L", "D/L", "d/l", "NA"]),
            "player_id": self.text(NUMBERS),
            "notes": self.text(["two\nlines", "#hash", '"', "\\", "\\N"]),
        }

    def ball(self):
        batter_runs = self.choice([0, 0, 1, 4, 6, 6, 6, 30, -8])
        extra_runs = self.choice([0, 0, 0, 1, -1])
        if self.random() < 0.002:
            batter_runs = extra_runs = 2**31 - 1
        sent_at = self.moment() + timedelta(minutes=10 * self.randint(0, 200))
        delay = timedelta(seconds=self.choice([5, 60, 61, 600, 601, -9]))
        return {
            "match_id": self.maybe(
                self.choice([1] * 8 + [*range(-2, 14), 2**40, 999]), 0.03
            ),
            "inning": self.maybe(self.choice([1, 1, 1, 2, 2, 2, 3, 0]), 0.03),
            "over": self.maybe(self.randint(-1, 21), 0.03),
            "ball": self.maybe(self.choice([*range(9), 2**31 - 1]), 0.03),
            "batting_team": self.text(TEAMS),
            "bowling_team": self.text(TEAMS),
            "batter": self.text(NAMES),
            "non_striker": self.text(NAMES),
            "bowler": self.text(NAMES[:2] * 10 + NAMES),
            "batter_runs": self.maybe(batter_runs),
            "extra_runs": self.maybe(extra_runs),
            "total_runs": self.maybe(
                self.choice([min(batter_runs + extra_runs, 2**31 - 1), 0])
            ),
            "extras_type": self.maybe(
                self.text(["wides", "noballs", "byes", "legbyes"]), 0.7
            ),
            "is_wicket": self.maybe(self.choice([0] * 15 + [1, 1, 2])),
            "player_dismissed": self.maybe(self.text([*NAMES, "Nobody"]), 0.8),
            "dismissal_kind": self.maybe(self.text(DISMISSAL_KINDS), 0.4),
            "fielder": self.text(NAMES),
            "commentary": self.maybe(self.text(["wide, wide", 'a "hit"']), 0.8),
            "bowled_at": self.maybe(sent_at - delay),
            "sent_at": sent_at,
        }

    def player(self):
        return {
            "player_id": self.maybe(self.choice([7] * 30 + [*range(-2, 70)])),
            "name": self.text(NAMES[:-1]),
            "team": self.text(TEAMS[:1]),
            "role": self.text(["batter"]),
            "batting_hand": self.text(["left", "right"]),
            "bowling_style": self.text(["spin", "pace"]),
            "country": None,
            "born": self.text(["01-01-1990", "02-02-1992"]),
            "average": self.text(NUMBERS[:1] * 60 + NUMBERS),
            "strike_rate": self.maybe(self.choice([123.4, 0.0, 1e-7, 1e21])),
        }

    def landing_files(self):
        files = []
        for file_id in range(150):
            entity = self.choice(list(HEADERS))
            content = self.csv_text(HEADERS[entity])
            if files and self.random() < 0.3:
                original = self.choice(files[:6])
                entity = original["entity"]
                content = original["content"]
            elif self.random() < 0.15:
                content = self.choice(
                    [None, "", "\n", "  \r\n ", "\r", HEADERS[entity]]
                )
            metadata = {
                "path": f"/landing/{entity}/{file_id}.csv",
                "landed_at": self.moment(),
            }
            files.append(
                {"file_id": file_id, "entity": entity, "content": content, **metadata}
            )
        return files

    def csv_text(self, expected_header):
        columns = expected_header.split(",")
        if self.random() < 0.4:
            columns = self.choices(
                [*columns, *columns, "extra", " id", '"date"', ""], k=len(columns)
            )
        header = ",".join(columns)
        value_pools = [self.choice(CELL_VALUES_BY_TYPE) for _ in columns]
        lines = [self.choice(["", "  "])] * self.choice([0, 0, 2]) + [header]
        for _ in range(self.randint(1, 6)):
            line = ",".join(map(self.choice, value_pools))
            malformed_lines = [
                header,
                "",
                "   ",
                f"{line},x",
                f'{line},"open, end',
                self.choice(value_pools[0]),
            ]
            lines.append(line if self.random() < 0.75 else self.choice(malformed_lines))
        line_ending = self.choice(["\n", "\r\n"])
        return line_ending.join(lines) + self.choice([line_ending, ""])

    def task_runs(self):
        states = (
            ["success"] * 4
            + ["failed"] * 3
            + ["running", "upstream_failed", "Success", None]
        )
        return [
            {
                "dag_id": dag_id,
                "run_id": run_id,
                "task_id": task_id,
                "state": self.choice(states),
                "execution_date": (execution_date := self.moment()),
                "try_number": self.maybe(self.randint(0, 3)),
                "start_date": self.maybe(execution_date),
                "end_date": self.maybe(
                    execution_date + timedelta(minutes=self.randint(-3, 25))
                ),
            }
            for dag_id in ("main", "side_%s")
            for run_id in range(60)
            for task_id in (*LOAD_TASK_TABLES, "run_extra", *REPORT_TASKS, "tidy_up")
            if self.random() < 0.6
        ]

    def load_audit(self):
        tables = [*LOAD_TASK_TABLES.values(), "üMPIRE list", "Players"]
        entries = {
            (self.randint(0, 70), self.choice(tables), self.moment()): self.maybe(
                self.choice([0, 49, 50, 100, 100, 100, 101, 200, 201, -5, 2**40])
            )
            for _ in range(450)
        }
        rows = [
            {
                "run_id": run_id,
                "table_name": table,
                "loaded_at": loaded_at,
                "inserted_rows": count,
            }
            for (run_id, table, loaded_at), count in entries.items()
        ]
        return rows + self.choices(rows, k=40)

    def log_files(self, task_runs):
        logs = {}
        for task in self.sample(task_runs, k=len(task_runs) * 3 // 4):
            name = f"{task['dag_id']}_{task['task_id']}_{task['execution_date'].isoformat()}"
            path = f"/logs/{name}{self.choice(['.log'] * 9 + ['.log.1'])}"
            content = self.maybe(
                "\n".join(self.choices(LOG_LINES, k=self.randint(0, 5)))
            )
            logs[path] = {
                "path": path,
                "modified_at": self.moment(),
                "content": content,
            }
        return list(logs.values())
