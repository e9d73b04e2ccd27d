"""Synthetic test data. All IP addresses, products and malformed values are fictitious."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq

from keytrail.schema import LOG_FIELDS, REQUIRED_FIELDS

START = 1_709_251_200  # 2024-03-01 00:00 UTC
ENGINES = {"seek.example": "q", "hunt.example": "p", "idle.example": "text"}
PUBLIC_SUFFIXES = (
    "example",
    "test",
    "co.test",
    "*.isle.test",
    "!port.isle.test",
    "a.*.deep.test",
    "bürow.test",
)
SHOP = "https://www.shop.example"
HIT_COLUMNS = ("source_file", *LOG_FIELDS)

_KEYWORDS = (
    *(
        "sun+hat",
        "Sun%20Hat",
        "+sun+hat%C2%A0",
        "sun+hap",
        "sun+hats",
        "sun++hat",
        "hat+hat+hat",
        "tent",
        "null",
    ),
    *(
        "%22best%22%09tent%0D%0A2",
        "back%5Cslash%5C",
        "100%",
        "%zz",
        "caf%C3%A9",
        "caf%E9",
        "%CE%9F%CE%94%CE%9F%CE%A3",
    ),
    *("%3Cerror%3E", "+", "", "%F0%9F%8E%81", "%EF%BF%A5", "a=b", "%23tag"),
)
_SEARCHES = (
    *["https://www.seek.example/s?lang=en&q={}&x="] * 4,
    *["http://find.hunt.example/web?p={}"] * 2,
    "https://user@seek.example.:8080/?q=old&%71={}#q=fragment",
    "https://seek.example.co.test/?q={}",
    "https://hunt.example.test/?p={}",
    "https://notseek.example/?q={}",
    "seek.example/?q={}",
    "https://Relay.Example/seek-example?q={}",
    "https://seek.example.port.isle.test/#q={}",
    "https://seek.example.north.isle.test/?q={}&q=",
)
_OTHER_REFERRERS = (
    *(
        None,
        "",
        "junk | text",
        f"{SHOP}/",
        f"{SHOP}/item?id=1",
        f"{SHOP}/item?id=2",
        "http://192.0.2.1/?q={}",
    ),
    *(
        "https://WWW.SEEK.EXAMPLE/?q={}",
        "https://other.test/?w={}&=x&n",
        "https://x.a.b.deep.test/?w={}",
    ),
)
_PRODUCTS = (
    *(
        "Hats;Sun Hat;1;19.99;",
        "Hats;Cap;2;7.50;201|202",
        "Camp;Tent;1;120;",
        "Camp;Peg;6;.5;|",
        ";Rope;1;3e1;;x",
    ),
    *(
        "Gift;Voucher;1;-5.00;",
        "Camp;Tent;.5;24.99",
        "Camp;; 2 ;64.;",
        "Hats;Sun Hat;0;007;",
        "Camp;Lamp;+1;12;",
    ),
    *(
        "",
        "Hats;Cap;1;;",
        "Camp;Tent",
        "Camp;Peg;two;1;",
        "Camp;Peg;1;NaN;",
        "Camp;Peg;1;1e999;",
        "Camp;Peg;1.5f;1;",
    ),
)
_EVENTS = (
    *[None] * 8,
    *["2"] * 6,
    *["12", "11", "1"] * 3,
    *("", " 1", "01", "+1", "1.0", "1.", "1\n", "1e0"),
    *("1,", "1,204", "11, 1", "2,12,11", " 12 ,207", "-1", "undefined"),
)
_BAD_TIMES = (
    None,
    "",
    "0",
    "n/a",
    "1709",
    "17093!",
    "17093x",
    "1709300000250",
    "1709300000\n",
    " 709300000",
)


def hit(time=0, ip="a", event=None, referrer=None, products=None, **fields):
    """Build a hit record. An integer ``time`` is an offset in seconds from ``START``."""
    values = {
        "hit_time_gmt": str(START + time) if isinstance(time, int) else time,
        "ip": ip,
        "event_list": event,
    }
    values |= {
        "source_file": "one.tsv",
        "referrer": referrer,
        "product_list": products,
        **fields,
    }
    return {name: values.get(name) for name in HIT_COLUMNS}


def search(time, keyword, ip="a", **fields):
    return hit(
        time, ip, referrer=f"https://www.seek.example/?q={quote(keyword)}", **fields
    )


def purchase(time, amount, ip="a", **fields):
    return hit(time, ip, "1", products=f"Camp;Tent;1;{amount};", **fields)


def make_edge_case_hits(count=900, seed=1):
    """Generate three weeks of skewed hits: a third come from one IP, and many share a timestamp."""
    rng = random.Random(seed)
    pick = rng.choice
    burst_starts = [rng.randrange(21 * 86400) for _ in range(25)]
    hits = [search(0, "soon overtaken", "patient"), purchase(9 * 86400, 15, "patient")]
    for _ in range(count):
        time = pick(burst_starts) + pick(
            (0, 0, 0, 1, 30, 999, 1800, 1801, 3600, 3601, 7200)
        )
        ip = (
            "gateway"
            if rng.random() < 1 / 3
            else pick((None, "", *"abcdefgh", f"rare{rng.randrange(40)}"))
        )
        row = hit(
            pick(_BAD_TIMES) if rng.random() < 0.08 else time,
            ip,
            pick(_EVENTS),
            pick(_SEARCHES if rng.random() < 0.5 else _OTHER_REFERRERS),
            (
                ",".join(rng.choices(_PRODUCTS, k=pick((1, 1, 2, 3, 6))))
                if rng.random() < 0.9
                else None
            ),
            source_file=pick(
                (
                    "input/a.tsv",
                    "input/a.tsv",
                    "input/b 1%.tsv",
                    "input/é/a.tsv",
                    "c",
                    "d",
                    "",
                )
            ),
            user_agent=pick(
                (None, "", "One", "Two", 'Tab 10"', "Four, five", "Six\tseven")
            ),
            geo_country=pick((None, "XA", "XB")),
            geo_region=pick((None, "N", "S")),
            geo_city=pick((None, "", "Town")),
            pagename=pick((None, "", "Front Page", "Sun Hat", "Tent", "WON")),
            page_url=pick(
                (
                    None,
                    f"{SHOP}/",
                    f"{SHOP}/item?id={rng.randrange(4)}",
                    f"{SHOP}/find?k={pick(_KEYWORDS)}",
                )
            ),
        )
        row["referrer"] = row["referrer"] and row["referrer"].format(pick(_KEYWORDS))
        hits += [row] * pick((1, 1, 1, 1, 1, 1, 1, 2, 3))
    rng.shuffle(hits)
    return hits + [search(day * 86400, "free samples", "idler") for day in range(21)]


def to_tsv(hits, columns=LOG_FIELDS, line_end="\n"):
    """Serialize hits as TSV, replacing newlines in values with spaces."""

    def format_field(value):
        value = (value or "").replace("\n", " ")
        return (
            '"' + value.replace('"', '""') + '"' if set(value) & set('\t",') else value
        )

    lines = [
        "\t".join(columns),
        *(
            "\t".join(format_field(row.get(name.lower())) for name in columns)
            for row in hits
        ),
    ]
    return line_end.join(lines) + line_end


def make_edge_case_files(stored_hits):
    """Build bucket objects with edge-case keys, headers and lines. Some duplicate rows from ``stored_hits``."""
    new_hits = iter(make_edge_case_hits(400, seed=2))

    def take_hits(count=20):
        return [next(new_hits) for _ in range(count)]

    duplicate_tsv = to_tsv(
        [*take_hits(), *stored_hits[:30], search(60, "late", "patient")]
    )
    header = to_tsv([])
    malformed_lines = "\n\t\nshort\n" + "\tx" * 14 + "\n"
    contents = {
        "input/a/hits.tsv": duplicate_tsv,
        "input/b/hits.tsv": duplicate_tsv,
        "input/crlf +&%20.tsv": "\ufeff \t\r\n"
        + to_tsv(take_hits(), line_end="\r\n").rstrip("\r\n"),
        "input/訪問 é.tsv": to_tsv(
            take_hits(), [name.upper() for name in reversed(LOG_FIELDS)], "\r"
        ),
        "input/_hidden:name*[1].tsv": to_tsv(
            take_hits(), ("extra", *REQUIRED_FIELDS, "extra", "")
        ),
        "input/../.up//.tsv": to_tsv(take_hits())
        + header
        + malformed_lines
        + header
        + to_tsv(take_hits()),
        "input/a/hits.tsv/inner.tsv": to_tsv(take_hits()),
        "input/" + "長" * 90 + ".tsv": to_tsv(take_hits()),
        "input/clean.tsv": to_tsv(
            [search(0, "tent"), purchase(1, 10), hit(2, "b", "1", products="bad")]
        ),
        "input/no-searches.tsv": to_tsv([purchase(0, 1)]),
        "input/header-only.tsv": header,
        "input/empty.tsv": "",
        "input/blank.tsv": "\ufeff\n \t \n",
        "input/commas.tsv": to_tsv(take_hits(2)).replace("\t", ","),
        "input/twice.tsv": to_tsv(take_hits(2), (*LOG_FIELDS, "PageName")),
        "input/lacking.tsv": to_tsv(take_hits(2), ("ip", "hit_time_gmt", "referrer ")),
        "input/upper.TSV": to_tsv(take_hits(2)),
        "archive/input/old.tsv": to_tsv(take_hits(2)),
        "input/a": "",
        "input/a/": "",
    }
    first_arrival = datetime(2024, 3, 18, 23, 30, tzinfo=UTC)
    return [
        {
            "object_key": key,
            "arrived_at": first_arrival + timedelta(hours=index * 7 % 40),
            "content": content,
        }
        for index, (key, content) in enumerate(contents.items())
    ]


def notice(notice_id, *keys, event="ObjectCreated:Put"):
    records = [
        {
            "eventName": event,
            "s3": {"bucket": {"name": "drop"}, "object": {"key": key, "size": 1}},
        }
        for key in keys
    ]
    return {
        "notice_id": notice_id,
        "received_at": datetime(2024, 3, 20, tzinfo=UTC),
        "payload": json.dumps({"Records": records}),
    }


def make_edge_case_notices(files):
    notices = [
        notice(index, quote(file["object_key"]))
        for index, file in enumerate(files)
        if index != 3
    ]
    valid = notice(0, "input/cut.tsv")["payload"]
    invalid_payloads = (
        valid[:-1],
        valid[:40],
        valid + "x",
        "",
        "null",
        '{"Event": "TestEvent"}',
        '{"Records": []}',
        '{"Records": 1}',
    )
    return [
        *notices,
        *notices[:2],
        notice(50, "input/gone+100%.tsv", "input/a/hits.tsv", None, "input/a/hits.tsv"),
        notice(51, "input/removed.tsv", event="ObjectRemoved:Delete"),
        notice(52)
        | {
            "payload": valid.replace("[", '[7, "x", null, ').replace(
                "cut", "after-junk"
            )
        },
        notice(53, "input/crlf+%2B%26%2520.tsv", "input/crlf%2B+%26%2520.tsv"),
        *(
            notice(60 + index) | {"payload": payload}
            for index, payload in enumerate(invalid_payloads)
        ),
    ]


def hits_table(hits):
    return pa.Table.from_pylist(
        list(hits), pa.schema([(name, pa.string()) for name in HIT_COLUMNS])
    )


def write_tables(folder, hits=(), files=(), notices=()):
    """Write all five input tables as Parquet and return the folder path."""
    string_type = pa.string()
    timestamp_type = pa.timestamp("us", "UTC")
    rules = {**dict.fromkeys(PUBLIC_SUFFIXES, False), "seek.example": True}
    tables = {
        "hits": hits_table(hits),
        "hit_files": pa.Table.from_pylist(
            list(files),
            pa.schema(
                {
                    "object_key": string_type,
                    "arrived_at": timestamp_type,
                    "content": string_type,
                }
            ),
        ),
        "arrival_notices": pa.Table.from_pylist(
            list(notices),
            pa.schema(
                {
                    "notice_id": pa.int64(),
                    "received_at": timestamp_type,
                    "payload": string_type,
                }
            ),
        ),
        "search_engines": pa.table(
            {"engine_domain": list(ENGINES), "keyword_param": list(ENGINES.values())}
        ),
        "suffix_rules": pa.table(
            {"suffix_rule": list(rules), "is_private": list(rules.values())}
        ),
    }
    Path(folder).mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)
