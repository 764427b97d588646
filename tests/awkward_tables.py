"""Edge-case input tables. All posts, names and malformed texts are synthetic."""

import json
from datetime import timedelta
from itertools import cycle, product

from tests.support import at

TEXTS = [
    "",
    " ",
    "null",
    "Vorquil's plan: 100% MAGA, a_b",
    "vorquil 100 percent aXb",
    "RT @x: re-elect #Us 45th VORQUIL",
    "M.A.G.A vorquil",
    "@maga_fan vorquil",
    "dictator http://x.example/yelmox vorquil",
    "magazine swamp swamp drain",
    "see(https://x.example/@a#b) now HTTP://X.EXAMPLE",
    "a@b.example @ # ## end#  x",
    "a&amp;b &lt;3 &quot;hi&quot; &amp;lt; it&#39;s &AMP; &am1p;",
    "  outer\tspaces\r\nand\nbreaks\r  ",
    "odd\x1cwhite\x85space\u00a0here\u2003and\u2028there\u3000zero\u200bwidth",
    'say "sure", \\ back\\"slash, ""',
    "#first CAFÉ cafe\u0301 Мост 川と橋 😡 👩\u200d💻 ٣१２ x² ½ impeach",
    "\ufeffmarked swamp",
    "2017 !!!",
    "the and of",
    "x" * 30_000 + " vorquil " + "y" * 20_000 + "http://z maga",
    " ".join(["word swamp"] * 3000) + " yelmox",
]

# Covers the hour when daylight saving ends in Chicago, both sides of each cutoff, and a future date.
MINUTES = [
    at(text)
    for text in (
        "2025-11-02 04:10",
        "2025-11-02 06:30",
        "2025-11-02 07:30",
        "2025-11-03 00:00",
        "2025-11-03 11:59",
        "2025-11-03 12:00",
        "2025-11-03 20:55",
        "2025-11-03 21:00",
        "2025-11-03 22:00",
        "2025-11-03 22:59",
        "2025-11-03 23:00",
        "2026-02-01 08:15",
    )
]

GOOD_TIME = "Mon Nov 03 22:05:59 +0000 2025"
FEED_TIMES = [
    GOOD_TIME,
    "Fri Nov 03 22:05:59 +0530 2025",
    "Mon Nov 03 23:59:59 -0930 2025",
    "Mon Nov 03 23:00:00 -0030 2025",
    "Tue Nov 04 22:30:00 +2359 2025",
    "Thu Feb 29 00:00:00 +1400 2024",
    "Sat Feb 29 00:00:00 +0000 2025",
    "Mon Nov 31 10:00:00 +0000 2025",
    "Mon Nov 03 24:00:00 +0000 2025",
    "Mon Nov 03 25:00:00 +0000 2025",
    "Mon Nov 03 22:05:60 +0000 2025",
    "Mon Nov 03 22:05:59 +0075 2025",
    "Xyz Nov 03 22:05:59 +0000 2025",
    "Mon NOV 03 22:05:59 +0000 2025",
    "Mon Nov 3 22:05:59 +0000 2025",
    "Mon Nov 03 22:05:59",
    GOOD_TIME + "\n",
    "2025-11-03T22:05:00+00:00",
    "",
]
ARCHIVE_TIMES = [
    "2025-11-03T22:05:31+00:00",
    "2025-11-03T22:05:00Z",
    "2025-11-03T22:05:00+01:00",
    "2025-11-03 22:05:00+00:00",
    "2025-11-31T22:05:00+00:00",
    "2025-11-03T24:00:00+00:00",
    "2025-11-03T22:05:60+00:00",
    "2025-11-3T22:05:00+00:00",
    "unknown",
    None,
    5,
]
NON_OBJECT_PAYLOADS = ["", " ", "42", "null", '"vorquil"', "[]", "stream stalled"]

CSV_EDGE_CASES = [
    "",
    ",",
    "1,1,web",
    "1,1,web,",
    '1,1,web,""',
    '"1","0","desk, night",good,"later, field"',
    '1,1,web,"never closed',
    '1,1,web,"closed"early',
    '1,1,web,fine,"broken later',
    '1,0,web,inner "quotes" are literal',
    '1,0,web, "so is this, one"',
    '1,1,web,"ends in a backslash\\"',
    '1,1,web,"""""',
    '1,1,web,"quoted"\u2028',
    "1, 1,web,padded label",
    "1,1.0,web,decimal label",
    "1,01,web,leading zero",
    "1,,web,no label",
    "1,2,web,unknown label",
]


def build_tables():
    """Build the rows of every input table, keyed by table name."""
    payloads = _payloads()
    arrivals = cycle(
        [*MINUTES[:-1], at("2025-11-03 22:29:59.999999"), at("2025-11-03 22:30")]
    )
    encoded = [None if payload is None else payload.encode() for payload in payloads]
    encoded += [b"\xff\xfe", message("vorquil X").encode().replace(b"X", b"\xc3")]
    return {
        "feed_messages": [
            (row_id, f"2025-11-03T{20 + row_id % 3}", MINUTES[0], payload)
            for row_id, payload in enumerate(payloads)
        ],
        "topic_records": [
            (n, time, data) for n, (data, time) in enumerate(zip(encoded, arrivals))
        ],
        "archive_lines": [
            (row_id, *line) for row_id, line in enumerate(_archive_lines())
        ],
        "labelled_lines": _labelled_lines(),
        "polarity_lines": _polarity_lines(),
        "scored_posts": _scored_posts(),
        "bucket_index": [
            tuple(entry("tweet_sentiments", int(time.timestamp())).values())
            for time in (MINUTES[3], MINUTES[8], MINUTES[8], at("2027-01-01 00:00"))
        ],
        "report_files": list(_report_files().items()),
        "holdout_scores": _holdout_scores(),
        "watch_terms": [
            *(
                ("desk", word)
                for word in (None, "", " ", "Swamp", "swamp", "swamp drain", "100%")
            ),
            *(
                ("desk", word)
                for word in ("a_b", "CAFÉ", "😡", '"sure"', "\\", "m.a", "\nbreaks")
            ),
            *(
                ("main", word)
                for word in ("swamp", "swam", "maga", "never said at all")
            ),
        ],
        "stop_words": [("the",), ("and",), ("of",), ("don't",), ("a",)],
    }


def message(text, created_at=GOOD_TIME, **more):
    return json.dumps({"created_at": created_at, "text": text, **more})


def archive_line(tweet, sentence, created_at):
    return json.dumps({"tweet": tweet, "sentence": sentence, "created_at": created_at})


def entry(report, hour, **overrides):
    labels = {
        name: f"old {name} {hour}"
        for name in ("date_range", "drange_low", "drange_top")
    }
    return {"ts": hour, "file": f"{report}.txt-{hour}", **labels, **overrides}


def index_body(*entries):
    return (
        "{"
        + ", ".join(f'"{int(item["ts"])}": {json.dumps(item)}' for item in entries)
        + "}"
    )


def _payloads():
    valid = message("vorquil swamp")
    return [
        *map(message, TEXTS),
        *(message("vorquil maga", time) for time in [*FEED_TIMES, None, 20251103]),
        *(message(text) for text in (None, 42, True, ["vorquil"], {"text": "vorquil"})),
        *(message("vorquil", delete=notice) for notice in (None, {}, {"id": 1}, False)),
        *NON_OBJECT_PAYLOADS,
        None,
        "{}",
        valid,
        valid,
        f" {valid}\n",
        f"[{valid}]",
        *(valid + suffix for suffix in (" x", valid, "]", "}", "]}", f",{valid}")),
        *(valid[:end] for end in (1, 20, -2, -1)),
        valid.replace('"', "'"),
        valid.replace("vorquil", "\\u0056orqu\\u0069l").replace(
            '"text"', '"t\\u0065xt"'
        ),
        valid.replace('"text"', '"Text"'),
        message(
            "other topic", user={"text": "vorquil", "created_at": "never", "delete": 1}
        ),
        json.dumps({"extended": {"text": "vorquil", "created_at": GOOD_TIME}}),
    ]


def _archive_lines():
    delays = cycle(timedelta(minutes=minutes) for minutes in (1, 10, 180, 181, 3000))
    delayed_rows = [
        (time + delay, archive_line(text, text.replace(".", ""), time.isoformat()))
        for (text, time), delay in zip(product(TEXTS[:-2], MINUTES), delays)
    ]
    time = MINUTES[8].isoformat()
    valid = archive_line("@maga_fan", "SCREENNAME", time)
    edge_case_lines = [
        *(archive_line(text, text, time) for text in TEXTS[-2:]),
        *(archive_line("swamp", "swamp", created_at) for created_at in ARCHIVE_TIMES),
        *(
            archive_line(*texts, time)
            for texts in [(None, "a"), ("a", None), (1, "a"), ("a", [])]
        ),
        *NON_OBJECT_PAYLOADS,
        archive_line("http://x.example/maga drain", "LINK drain", time),
        *(valid, valid, valid[:-1], valid + valid, f"[{valid}]", "{}"),
    ]
    return delayed_rows + [(MINUTES[9], line) for line in edge_case_lines]


def _quote_csv_field(text):
    return '"' + " ".join(text.replace("\r", "\n").split("\n")).replace('"', '""') + '"'


def _labelled_lines():
    header = "row,1,origin,a header that could pass for an example"
    examples = [
        f"{row_id},{row_id % 2},web,{_quote_csv_field(text)}"
        for row_id, text in enumerate(TEXTS)
    ]
    repeats = [
        f"1,1,web,{'often ' * count}{'twice ' * (count % 3)}" for count in range(1, 7)
    ]
    lines = [*examples, header, *CSV_EDGE_CASES, *repeats, examples[3], header + " "]
    return [*enumerate(lines), (-5, header)]


def _polarity_lines():
    examples = [
        f'"{label}",1,"Mar 1, 2019",none,someone,{_quote_csv_field(text)}'
        for text, label in zip(TEXTS, cycle("40204"))
    ]
    return list(
        enumerate(
            [*examples, *(f"2,1,{line}" for line in CSV_EDGE_CASES), "1,a,b,c,d,e"]
        )
    )


def _scored_posts():
    predictions = cycle([0.0, 1.0, 4.0, None, 0.0, 2.0, -0.0])
    delays = cycle(timedelta(minutes=minutes) for minutes in (0, 1, 125, 200, 30))
    last_arrival = at("2025-11-04 00:00")
    rows = [
        (time, min(time + delay, last_arrival), text, prediction)
        for (text, time), prediction, delay in zip(
            product([*TEXTS[:-2], None], MINUTES), predictions, delays
        )
    ]
    rows += [(MINUTES[8], MINUTES[9], text, 1.0) for text in TEXTS[-2:]]
    rows += [
        (
            at("2025-11-03 05:10"),
            at("2025-11-03 08:00"),
            "swamp at the last moment",
            1.0,
        ),
        (
            at("2025-11-03 05:10"),
            at("2025-11-03 08:00:00.000001"),
            "swamp just too late",
            1.0,
        ),
        (at("2025-11-03 07:00:01.234567"), at("2025-11-03 07:00:01"), None, None),
        (at("1969-12-31 23:59"), at("2025-11-03 09:00"), "maga before the epoch", 0.0),
        (None, last_arrival, "undated swamp", 1.0),
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[40:50]


def _report_files():
    def build_bucket_json(hour, texts):
        predictions = cycle([0, 1.0, None, 4, 0.0, 2.5e-3, 1e30])
        return json.dumps(
            [[hour, text, value] for text, value in zip(texts, predictions)]
        )

    malformed_buckets = [
        *NON_OBJECT_PAYLOADS[:-2],
        "{}",
        "[null]",
        "[1]",
        "[[]]",
        '[[1, "a"]]',
        '[[1, "a", 0, 0]]',
        '[[1.0, "a", 0]]',
        '[["1", "a", 0]]',
        '[[null, "a", 0]]',
        "[[1, 2, 0]]",
        '[[1, "a", "0"]]',
        '[[1, "a", true]]',
        '[[1, "a", 0], {"a": 1}]',
        '[[1, "a", 0], [1, "b"',
        '[[1, "a", 0]] []',
    ]
    malformed_indexes = [
        *NON_OBJECT_PAYLOADS,
        index_body(entry("desk", 3600))[:-1],
        index_body(entry("desk", 3600), entry("desk", 7200, date_range=None)),
        index_body(entry("desk", 3600, file=7)),
        index_body(entry("desk", 3600, ts="3600")),
        index_body(entry("desk", 3600, ts=3600.0)),
        json.dumps({"7200": entry("desk", 3600)}),
        json.dumps({"1": 5, "3600": entry("desk", 3600)}),
        json.dumps({"3600": None}),
    ]
    unusual_name = "é a/b.txt-1-index.json"
    return {
        "desk.txt-0": build_bucket_json(0, ["swamp"]),
        "desk.txt-3600": build_bucket_json(99, [*TEXTS, None]),
        "desk.txt-7200": build_bucket_json(7200, [*TEXTS[:12], *TEXTS[:12], None]),
        "desk.txt-10800": '[[10800, "cut',
        "desk.txt-9999999999": build_bucket_json(1, ["newest, but unlisted"]),
        "desk.txt-03600": build_bucket_json(1, ["not a bucket file"]),
        "desk.txt-10000000000": "[]",
        "desk-index.json": index_body(
            entry("desk", 7200, date_range="superseded", file="superseded.txt-1"),
            entry("desk", 3600, note="an extra field"),
            entry("desk", 10800),
            entry("desk", 14400),
            entry("desk", 18000, file="notes.md"),
            entry("desk", 7200),
        ),
        "borrower-index.json": index_body(entry("borrower", 1, file="desk.txt-3600")),
        f"{unusual_name}.txt-3600": " [ ] ",
        f"{unusual_name}-index.json": index_body(entry(unusual_name, 3600)),
        "bare-index.json": "{}",
        "notes.md": "[]",
        ".txt-3600": "[]",
        "-index.json": index_body(entry("nameless", 3600)),
        "damaged8.txt-3600": build_bucket_json(3600, ["maga"]),
        **{f"damaged.txt-{i}": body for i, body in enumerate(malformed_buckets)},
        **{f"damaged{i}-index.json": body for i, body in enumerate(malformed_indexes)},
    }


def _holdout_scores():
    infinity = float("inf")
    scores = [
        0.5,
        0.5,
        0.1,
        -0.0,
        0.0,
        1e300,
        -infinity,
        infinity,
        float("nan"),
        None,
        0.9,
    ]
    mixed = [
        ("mixed", label, prediction, score)
        for (label, prediction), score in zip(
            [*product([0, 1, 4, None], [0.0, 1.0, 4.0, 0.5, None])] * 2, cycle(scores)
        )
    ]
    rows = [
        *mixed,
        ("Mixed", 1, 1.0, 0.3),
        ("all_tied", 0, 1.0, 0.0),
        ("all_tied", 1, 1.0, -0.0),
        ("silent", 1, None, None),
    ]
    rows_with_ids = [(-i, *row) for i, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[37:40]
