"""Generate small input tables with many edge cases.

All names, numbers and corrupted documents are synthetic. Values are sampled from short lists and
timestamps at coarse intervals, so ties and exact boundary values are frequent.
"""

import hashlib
import json
import random
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

from filingpulse.schemas import RAW_FIELDS
from tests.support import TAXONOMY

# This local time does not exist in New York because it falls in the daylight saving time gap.
_FIRST_ARRIVAL = datetime(2026, 3, 8, 2, 30)
_TICK = timedelta(microseconds=1)

_CIKS = (
    ["0000000001"] * 12
    + [f"{n:010d}" for n in range(2, 16)]
    + [None, "", "42", "0000000001\n"]
)
_NAMES = ["Acme"] * 8 + [
    " acme ",
    "Straße AG",
    "STRASSE AG",
    "Strong Growth Inc",
    "A$1 {company} \\ 5%",
    'Say "Loss" 📈',
    "é" * 4790 + " strong gains growth",
    "\tTab",
    "  ",
    "",
    None,
]
_EVENTS = (
    TAXONOMY.event_types
    + ["AUDITOR_CHANGE"] * 6
    + ["bankruptcy", " OTHER", "VOTE", "", None]
)
_EDGE_CASE_DATES = [
    None,
    "",
    "2026-3-1",
    "2026/05/17",
    "2026051700",
    "2026-13-45",
    "2026-02-29",
    "2024-02-29",
    "17-07-2026",
    "20260-0517",
    " 2026-05-17",
    "2026-05-17T09:30:00",
    "2026-05-170",
    "２０２６-05-17",
    "2027-01-01",
]
_ZONES = (
    ["Z"] * 3 + ["-04:00"] * 6 + ["+05:45", "-00:30", "", "z", ".5Z", "+0100", "Z "]
)
_LABELS = ["POSITIVE", "NEGATIVE"] * 4 + [
    "NEUTRAL",
    "MIXED",
    "positive",
    "UNSURE",
    "",
    None,
]
_SCORES = [0.0, 1.0, 0.03125, 0.61235, 0.99995, 0.00005, 0.7104411721229553, 0.25, None]
_WORDS = "growth GROWTH gains loss Loss weak the losses' loss2loss lossy éloss İloss -".split()
_WORDS.append("\n")
_EDGE_CASE_DOCUMENTS = [
    "",
    " \n",
    "{}",
    "null",
    "7",
    '"text"',
    "[{}]",
    "{} junk",
    "{}{}",
    "{},{}",
    "{}],[{}",
    "{'cik': '1'}",
    '{"cik": ',
    '{"cik": "1\n}',
    '{"cik": "1", "cik": "2", "CIK": 3}',
    '{"cik": 42, "form_type": true, "company_name": null, "item_code": ["1.01", 2]}',
    '{"filed_date": null}',
    '{"filed_date": 20260517}',
    '{"filed_date": "20260517"}',
    '{"filed_date": 1, "filed_date": "2026-05-17"}',
    '{"filed_date": "2026-05-17", "filed_date": null}',
    '{"filed_date": [], "event_type": {}}',
    '{"event_type": ["OTHER"]}',
    '{"event_type": "[\\"OTHER\\"]"}',
    '{"event_type": 5, "filing_id": "5"}',
    '{"filing_id": 5, "event_type": "5"}',
    '{"poller": {"filed_date": null, "event_type": [], "a": 1, "a": 2}}',
    '\r\n\t{"\\u0063ik": "escaped", "a \\"b\\"": 1.5, "": false}\n',
]


def _make_filing_id(accession_number):
    return hashlib.md5(accession_number.encode()).hexdigest()


def _generate_filings(rng):
    rows = []
    for record_id in rng.sample(range(-(1 << 21), 1 << 22), 500):
        arrived_at = _FIRST_ARRIVAL + timedelta(
            days=rng.randrange(140), hours=rng.randrange(2)
        )
        arrived_at += rng.choice([0, 0, 0, 1]) * _TICK
        published = arrived_at - timedelta(
            seconds=rng.choice([0, 1, 600, 601, 14400, 5_000_000])
        )
        accession = f"A-{rng.choice([0, rng.randrange(150), rng.randrange(150)])}"
        use_edge_case_date = rng.random() < 0.15
        rows.append(
            {
                "record_id": record_id,
                "arrived_at": arrived_at,
                "filing_id": rng.choice(
                    [_make_filing_id(accession)] * 25 + [None, "", " ", "X"]
                ),
                "company_name": rng.choice(_NAMES),
                "cik": rng.choice(_CIKS),
                "form_type": rng.choice(
                    ["8-K"] * 5 + ["8-K/A"] * 3 + ["8-k", "", None]
                ),
                "filed_date": (
                    rng.choice(_EDGE_CASE_DATES)
                    if use_edge_case_date
                    else f"{published:%Y-%m-%d}"
                ),
                "filed_datetime": rng.choice(
                    [f"{published:%Y-%m-%dT%H:%M:%S}{rng.choice(_ZONES)}"] * 20
                    + [None, "", "2026-02-30T10:00:00Z", "2026-05-01T25:00:00Z"]
                ),
                "accession_number": rng.choice(
                    [accession, f" {accession} ", " ", None]
                ),
                "filing_url": rng.choice(
                    [f"https://filings.example/{accession}", "", None]
                ),
                "item_code": rng.choice(
                    ["1.03", " 2.02 ", "2.02,9.01", "UNKNOWN", " ", None]
                ),
                "event_type": rng.choice(_EVENTS),
                "ingested_at": rng.choice([f"{arrived_at:%Y-%m}", "é", "", None]),
            }
        )
    return rows + rng.choices(rows, k=40)


def _generate_answer(rng):
    scores = {
        name: rng.choice(_SCORES)
        for name in ("positive", "negative", "neutral", "mixed")
    }
    return {"label": rng.choice(_LABELS), "scores": rng.choice([scores] * 9 + [None])}


def _generate_replies(rng, filings):
    hour = timedelta(hours=1)
    delays = [
        timedelta(0),
        hour,
        -hour,
        hour + _TICK,
        -hour - _TICK,
        hour / 2,
        900 * hour,
    ]
    arrival_times = {
        row["filing_id"]: row["arrived_at"] for row in filings if row["filing_id"]
    }
    return [
        {
            "filing_id": filing_id,
            "replied_at": arrived_at + rng.choice(delays),
            **_generate_answer(rng),
        }
        for filing_id, arrived_at in [
            *arrival_times.items(),
            ("never filed", _FIRST_ARRIVAL),
        ]
        if rng.random() < 0.85
    ]


def _generate_api_calls(rng, filings, replies):
    filing_ids = [row["filing_id"] for row in filings] + ["only rescored"]
    rows = []
    for call_id in range(60):
        tied_reply = rng.choice(replies[:6])
        requested_ids = rng.choices(filing_ids, k=rng.randrange(6)) + [
            tied_reply["filing_id"]
        ] * rng.randrange(3)
        results = [
            rng.choice([_generate_answer(rng)] * 9 + [None]) for _ in requested_ids
        ]
        rows.append(
            {
                "call_id": call_id,
                "called_at": tied_reply["replied_at"],
                "filing_ids": requested_ids,
                "results": rng.choice(
                    [results] * 6 + [results[1:], results + [None], None]
                ),
                "error_code": rng.choice([None] * 8 + ["THROTTLED", ""]),
            }
        )
    return rows + rows[:5]


def _generate_bronze_files(rng, filings):
    contents = [
        json.dumps(
            {name: row[name] for name in RAW_FIELDS if row[name] is not None},
            indent=rng.choice([None, 2]),
            ensure_ascii=rng.random() < 0.5,
        )
        for row in filings[:90]
    ]
    files = {
        f"day {n % 3}/{n}.json": text
        for n, text in enumerate(contents + _EDGE_CASE_DOCUMENTS)
    }
    for path in (
        "top.json",
        "a/b/c.json",
        "a/_x.json",
        "a/.x.json",
        "a/x.json.tmp",
        "a/x.JSON",
    ):
        files[path] = contents[0]
    return [
        {
            "file_path": path,
            "modified_at": rng.choice(filings)["arrived_at"],
            "content": content,
        }
        for path, content in files.items()
    ]


def _generate_feed_entry(rng, filing_number):
    company_name = rng.choice(
        ["Acme", "A - B (2019) (Holdings)", "Oil & Gas <é>", "Strong Growth", "007"]
    )
    form_type = rng.choice(["8-K"] * 8 + ["8-K/A", "10-Q"])
    title = f"{form_type} - {company_name} {rng.choice(['(0000000042) '] * 8 + ['(7) ', ''])}(Filed by)"
    items = rng.choices(
        ["1.01", "1.03", "2.01", "5.07", "9.01", "10.01"], k=rng.randrange(5)
    )
    text_by_tag = {
        "title": title,
        "summary": "Size: 2.05 MB. "
        + " ".join(f"Item {item}: Text." for item in items),
        "updated": rng.choice(
            ["2026-07-31T21:00:00-04:00"] * 8 + ["soon", "31 July 2026", ""]
        ),
        "id": rng.choice(
            [f"accession-number=F-{filing_number}"] * 12
            + ["accession-number=", "x", " "]
        ),
    }
    encoders = [
        escape,
        escape,
        "<![CDATA[{}]]>".format,
        lambda text: f"\n  {escape(text)}\t",
    ]
    children = [
        f"<{tag}>{rng.choice(encoders)(text)}</{tag}>"
        for tag, text in text_by_tag.items()
    ]
    children.append(
        f'<link href="https://filings.example/?a=1&amp;n={filing_number}"/>'
    )
    return (
        f"<entry>{''.join(child for child in children if rng.random() < 0.93)}</entry>"
    )


def _generate_feed_polls(rng):
    rows = []
    for step, poll_id in enumerate(rng.sample(range(100), 60)):
        entries = [
            _generate_feed_entry(rng, step + rng.randrange(6))
            for _ in range(rng.randrange(7))
        ]
        body = "".join(rng.choice([entries, ["<entry/>", *entries]]))
        feed_xml = f'<feed xmlns="urn:example:feed"><title>News</title>{body}</feed>'
        valid_payloads = [
            feed_xml,
            f'<?xml version="1.0" encoding="UTF-8"?>\n{feed_xml}\n<!-- end -->',
        ]
        invalid_payloads = [
            None,
            "",
            feed_xml[:-3],
            feed_xml * 2,
            f"{feed_xml}x",
            f"{feed_xml}<a/>",
            f"<p>{body}</p>",
        ]
        rows.append(
            {
                "poll_id": poll_id,
                "feed_id": rng.choice([1, 1, 2]),
                "polled_at": _FIRST_ARRIVAL
                + timedelta(hours=step // 3 * 5)
                + step % 2 * _TICK,
                "http_status": rng.choice([200, 503, None]),
                "xml": (
                    invalid_payloads[step // 4 % 7]
                    if step % 4 == 3
                    else rng.choice(valid_payloads)
                ),
            }
        )
    return rows + rows[:8]


def _generate_texts(rng, filings):
    bodies = [" ".join(rng.choices(_WORDS, k=rng.randrange(1, 12))) for _ in range(130)]
    bodies += [
        None,
        "",
        " ",
        "📈" * 4795 + " losses",
        "x " * 2400 + "loss weak",
        "gains " * 159,
    ]
    return [
        {
            "text_id": text_id,
            "filing_id": rng.choice(filings)["filing_id"],
            "fetched_at": datetime(2026, 1, 1) + rng.randrange(-2, 2) * _TICK,
            "body": body,
            "analyst_label": rng.choice(_LABELS),
        }
        for text_id, body in zip(
            rng.sample(range(-(1 << 60), 1 << 60), len(bodies)), bodies
        )
    ]


def generate_tables(seed=8):
    """Generate rows for every non-configuration table, keyed by table name."""
    rng = random.Random(seed)
    filings = _generate_filings(rng)
    replies = _generate_replies(rng, filings)
    seen_ids = [
        _make_filing_id(f"{prefix}-{number}")
        for prefix in "AF"
        for number in range(1, 150, 5)
    ]
    return {
        "filings": filings,
        "sentiment_replies": replies,
        "scoring_calls": _generate_api_calls(rng, filings, replies),
        "bronze_files": _generate_bronze_files(rng, filings),
        "feed_polls": _generate_feed_polls(rng),
        "filing_texts": _generate_texts(rng, filings),
        "seen_filings": [{"filing_id": filing_id} for filing_id in seen_ids],
    }
