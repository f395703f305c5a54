"""Small input tables covering edge cases. All people, lines and payloads are synthetic, and many are deliberately
malformed. Keys are skewed: one ticket, passenger, search and request each account for about a third of their table.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.operators.features import INPUT_NAMES, TITLES
from coppice.sources.tables import SCHEMAS

FIXED_TABLES = ("environments", "serving_endpoints", "model_versions", "forest_trees")
START = datetime(2025, 6, 1, tzinfo=UTC)
HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
PASSENGER_IDS = [-(2**63), -7, 0, 2**63 - 1, *range(10, 900, 3)]

# Values injected to corrupt manifest CSV fields and JSON payload fields.
MALFORMED_CSV_FIELDS = [
    *(
        "",
        "NA",
        "N/A",
        "NaN",
        "NULL",
        '"NA"',
        '""',
        "null",
        " NA",
        " ",
        '"',
        '"open',
        'in"side',
        '"closed"tail',
    ),
    *(
        '"a""b"',
        '"a,b"',
        '"x"y"z',
        '""""',
        '"""',
        "a,b",
        "\\",
        '"a\\"',
        "Åsa",
        "\u2028",
        "1\u2028",
        "٣",
    ),
    *(
        "007",
        "-0",
        "-3",
        "+3",
        "3.",
        ".5",
        "2.50",
        '"2"',
        '"1"2',
        "1e3",
        " 4",
        "4 ",
        "inf",
        "three",
        "-",
    ),
    *(
        "4294967297",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1" * 25 + ".5",
    ),
]
MALFORMED_JSON_VALUES = [
    "null",
    "true",
    '"1"',
    '"NaN"',
    "NaN",
    "-Infinity",
    "[1]",
    '{"age":1}',
    "01",
    "1.",
    "'1'",
    "1" * 25,
]
EDGE_CASE_NAMES = [
    "Roe, Mrs. Ada (Mr. Bo)",
    "Roe, Dr. Cy, Miss. Di",
    "Roe, mr. Ed",
    "Roe,Master. Fi",
    "Røe, Señor. Gu",
]


def build_tables(seed=1):
    rng = random.Random(seed)
    requests = _random_requests(rng)
    return {
        "passengers": [
            _random_passenger(rng, passenger_id) for passenger_id in PASSENGER_IDS
        ],
        "manifest_lines": _random_manifest_lines(rng),
        "passenger_changes": _add_duplicates(
            rng, [_random_change(rng, change_id) for change_id in range(150)]
        ),
        "score_history": _add_duplicates(rng, _random_scores(rng)),
        "scoring_requests": _add_duplicates(rng, requests) + requests[:1] * 150,
        "request_outcomes": _add_duplicates(
            rng,
            [_random_outcome(rng, outcome_id, requests) for outcome_id in range(500)],
        ),
        "tuning_trials": _add_duplicates(
            rng, [_random_trial(rng, trial_id) for trial_id in range(200)]
        ),
        **_random_model_tables(rng),
    }


def write(output_dir, tables):
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_rows(path, table, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


def random_manifest_line(rng):
    fields = [
        str(rng.randrange(300)),
        str(rng.randrange(2)),
        "3",
        '"Roe, Mrs. Ada ""Addie"""',
        "female",
    ]
    fields += [
        str(rng.randrange(80)),
        "1",
        "0",
        "0042",
        f"{rng.uniform(5, 90):.2f}",
        "",
        rng.choice("CQS"),
    ]
    for _ in range(rng.choice([0, 1, 1, 2])):
        fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_CSV_FIELDS)
    return ",".join(fields)


def payload(rng):
    fields = {name: json.dumps(rng.choice([0, 1, 1.0])) for name in INPUT_NAMES}
    fields |= {
        "age": str(rng.randrange(-2, 80)),
        "fare": f"{rng.uniform(0, 9):.3f}e1",
        "pclass": rng.choice("123"),
    }
    if rng.random() < 0.2:
        fields[rng.choice([*INPUT_NAMES, "extra", "AGE"])] = rng.choice(
            MALFORMED_JSON_VALUES
        )
    if rng.random() < 0.05:
        del fields[rng.choice(INPUT_NAMES)]
    text = (
        "{"
        + ", ".join(
            f'"{name}": {fields[name]}'
            for name in rng.sample(list(fields), len(fields))
        )
        + "}"
    )
    edge_cases = [
        "",
        " ",
        "null",
        "{}",
        "3",
        f"[{text}]",
        f"{text} x",
        f"{text}{text}",
        f"{text},{text}",
        f"{text}]",
    ]
    edge_cases += [
        f"\n {text}\t",
        text[:-1],
        text[:-1] + ",}",
        text.replace('"', "'"),
        text.replace("age", "\\u0061ge"),
    ]
    return _maybe_edge_case(rng, text, *edge_cases, None)


def random_tree(rng, max_depth):
    """Generate a random decision tree. Class shares are multiples of 1/64, so their sums are exact in any order."""
    thresholds = {
        "age": [11.5, 28.0, 40.0],
        "fare": [10.0, 14.45, 50.0],
        "fare_log": [2.5, 3.5],
        "pclass": [1.0, 2.5],
    }
    nodes = [{"weight": 1000, "class1_share": 0.5}]
    depths = [0]
    for node, depth in zip(nodes, depths):
        if depth < max_depth and node["weight"] > 1 and rng.random() < 0.85:
            feature = rng.choice(
                [*thresholds, "sex_male", "is_child", "title_mrs", "family_size"]
            )
            left_weight = rng.randrange(1, node["weight"])
            node |= {
                "feature": feature,
                "threshold": rng.choice(thresholds.get(feature, [0.5, 1.0])),
            }
            node |= {"left_pos": len(nodes), "right_pos": len(nodes) + 1}
            for weight in (left_weight, node["weight"] - left_weight):
                nodes.append({"weight": weight, "class1_share": rng.randrange(65) / 64})
                depths.append(depth + 1)
    return nodes


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _add_duplicates(rng, rows):
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _random_passenger(rng, passenger_id):
    return {
        "passenger_id": passenger_id,
        "survived": _maybe_edge_case(rng, rng.randrange(2), None, 2, -1, 2**32 + 1),
        "pclass": _maybe_edge_case(rng, rng.randrange(1, 4), None, 0, 4, 2**32 + 1),
        "full_name": _maybe_edge_case(
            rng, f"Roe, {rng.choice(list(TITLES))} Jo", None, *EDGE_CASE_NAMES, "", "  "
        ),
        "sex": _maybe_edge_case(
            rng, rng.choice(["male", "female"]), None, "Male", "male ", "", " ", "\t"
        ),
        "age": _maybe_edge_case(
            rng,
            rng.choice([11.9, 12.0, 18.0, 28.0, 60.0]),
            None,
            math.nan,
            math.inf,
            -math.inf,
            -0.0,
            0.0,
        ),
        "sibsp": _maybe_edge_case(
            rng, rng.choice([0, 0, 1]), None, -1, 2**31 - 1, 2**31
        ),
        "parch": _maybe_edge_case(rng, 0, 1, 2, 2**31 - 1),
        "ticket": _maybe_edge_case(
            rng,
            rng.choice(["CHARTER", *2 * [str(rng.randrange(40))]]),
            None,
            "",
            " ",
            "charter",
            "07",
        ),
        "fare": _maybe_edge_case(
            rng,
            rng.choice([7.25, 14.45, rng.uniform(5, 90)]),
            None,
            math.nan,
            math.inf,
            -1.0,
            -0.5,
            0.0,
        ),
        "cabin": _maybe_edge_case(rng, None, "C85", "", " "),
        "embarked": _maybe_edge_case(rng, rng.choice("SSSC"), None, "X", " C", "s", ""),
    }


def _random_manifest_lines(rng):
    files = {
        "mixed.csv": [
            HEADER,
            *(
                _maybe_edge_case(rng, random_manifest_line(rng), "", HEADER, " ", "1,2")
                for _ in range(600)
            ),
        ],
        "clean.csv": [HEADER, *['5,1,3,"Roe, Mr. Al",male,30,0,0,17,7,,S'] * 40],
        "headless.csv": [random_manifest_line(rng) for _ in range(5)],
        "header_only.csv": [HEADER],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [
        {
            "line_id": line_id,
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "delivered_at": START,
        }
        for line_id, (name, line_no, text) in enumerate(rng.sample(lines, len(lines)))
    ]


def _random_change(rng, change_id):
    passenger_id = rng.choice([10, rng.choice(PASSENGER_IDS), rng.randrange(60)])
    return _random_passenger(rng, passenger_id) | {
        "change_id": change_id,
        "change_kind": _maybe_edge_case(
            rng, rng.choice(["upsert", "upsert", "delete"]), "UPSERT", "touch"
        ),
        "changed_at": START + timedelta(days=rng.randrange(4)),
        "received_at": START + timedelta(days=rng.randrange(9)),
    }


def _random_scores(rng):
    score_fns = {
        1: lambda label: 0.38,
        2: lambda label: rng.randrange(101) / 100,
        3: lambda label: 0.5 + rng.random() * 1e-12,
        4: lambda label: min(1.0, max(0.0, rng.gauss(0.2 + 0.6 * label, 0.2))),
        5: lambda label: min(1.0, max(0.0, rng.gauss(0.3 + 0.4 * label, 0.2))),
        6: lambda label: 1.0 - label,
        99: lambda label: rng.random(),
    }
    rows = []
    for version_id, score_fn in score_fns.items():
        for passenger_id in rng.sample([*PASSENGER_IDS, *range(1000, 1020)], 200):
            label = rng.randrange(2)
            score = _maybe_edge_case(
                rng, score_fn(label), None, math.nan, -0.1, 1.5, math.inf
            )
            rows.append(
                (
                    version_id,
                    passenger_id,
                    _maybe_edge_case(rng, label, None, 2),
                    int((score or 0) > 0.5),
                    score,
                )
            )
    rows += [(7, 5000, 1, 1, 0.9), (7, 5001, 1, 0, -0.0), (7, 5002, 1, 0, 0.0)]
    rows += [(8, 10, None, 1, 0.9), (9, 10, 0, 0, 0.1)]
    columns = ("version_id", "passenger_id", "label", "prediction", "probability")
    return [dict(zip(columns, row), scored_at=START) for row in rows]


def _random_requests(rng):
    rows = []
    edge_case_endpoints = [None, "Main", "old", "lost", "(none)"]
    for request_id in range(400):
        requested_at = START + timedelta(
            hours=rng.randrange(0, 240, 6), microseconds=rng.choice([-1, 0, 1, 10**9])
        )
        rows.append(
            {
                "request_id": request_id,
                "endpoint_name": _maybe_edge_case(
                    rng, rng.choice(["main", "main", "side"]), *edge_case_endpoints
                ),
                "caller_id": _maybe_edge_case(
                    rng, rng.choice([1, request_id, rng.randrange(9)]), None
                ),
                "requested_at": requested_at,
                "received_at": requested_at
                + timedelta(
                    minutes=rng.choice([-5, 10, 9000]), microseconds=rng.randrange(2)
                ),
                "payload": payload(rng),
            }
        )
    rows[0] |= {
        "endpoint_name": "main",
        "payload": json.dumps(dict.fromkeys(INPUT_NAMES, 1)),
    }
    return rows


def _random_outcome(rng, outcome_id, requests):
    request = rng.choice([requests[0], *rng.choices(requests, k=2)])
    delay = timedelta(
        hours=rng.choice([0, 30, 72, 200]), microseconds=rng.choice([-1, 0, 0, 1])
    )
    return {
        "outcome_id": outcome_id,
        "request_id": _maybe_edge_case(rng, request["request_id"], -1),
        "survived": _maybe_edge_case(rng, rng.randrange(2), None, 2, 2**32),
        "reported_at": request["requested_at"] + delay,
    }


def _random_trial(rng, trial_id):
    return {
        "trial_id": trial_id,
        "search_id": rng.choice([1, rng.randrange(60), rng.randrange(60)]),
        "env_name": rng.choice(["dev", "prod"]),
        "trial_no": rng.randrange(-1, 35),
        "n_estimators": rng.choice([50, 100]),
        "max_depth": rng.choice([3, 5, 7]),
        "min_samples_split": 2,
        "trial_status": _maybe_edge_case(rng, "ok", "fail", "running", "OK"),
        "roc_auc": _maybe_edge_case(
            rng, rng.randrange(70, 90) / 100, None, math.nan, 1.2, -0.1, 0.0, 1.0
        ),
        "started_at": START,
    }


def _random_model_tables(rng):
    versions = [
        (1, "first", "1", None, 0),
        (4, "first", "2", ["Champion"], 0),
        (5, "first", "9", ["Old", "Champion"], 12),
        (2, "first", "10", ["champion", None], 20),
        (7, "second", "3", [], 3),
        (3, "second", "11", [], 1),
        (8, "second", "12", [], 0),
        (9, "second", "100", [], 10),
        (6, "third", "1", ["Champion"], 0),
    ]
    environments = [
        ("prod", "first", "main", None, 0.7),
        ("dev", "first", "side", "10", 0.0),
        ("Staging", "second", "side", None, 0.5),
        ("mispinned", "first", "new", "09", 0.5),
        ("archive", "third", "archive", None, 1.0),
        ("sandbox", "none", "old", None, 0.5),
    ]
    endpoints = [
        ("main", "first", "9"),
        ("side", "second", "3"),
        ("old", "first", "2"),
        ("lost", "first", "77"),
    ]
    forests = [(version_id, n_trees) for version_id, *_, n_trees in versions] + [
        (12345, 2)
    ]
    threshold_columns = (
        "min_accuracy",
        "min_precision",
        "min_recall",
        "min_f1_score",
        "min_roc_auc",
    )
    return {
        "model_versions": [
            dict(zip(("version_id", "model_name", "model_version", "aliases"), row))
            | {"input_names": INPUT_NAMES, "created_at": START}
            for row in versions
        ],
        "forest_trees": [
            {
                "tree_id": version_id * 100 - i,
                "version_id": version_id,
                "tree_no": 2 * i,
                "nodes": random_tree(rng, 4),
            }
            for version_id, n_trees in forests
            for i in range(n_trees, 0, -1)
        ],
        "environments": [
            dict(
                zip(("env_name", "model_name", "endpoint_name", "pinned_version"), row)
            )
            | {"schema_name": "shared", "max_evals": 2}
            | dict.fromkeys(threshold_columns, row[-1])
            for row in environments
        ],
        "serving_endpoints": [
            dict(zip(("endpoint_name", "model_name", "model_version"), row))
            for row in endpoints
        ],
    }
