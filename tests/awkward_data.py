"""Edge-case rows for every table. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, message, payload

_TEXTS = [
    None,
    "",
    "''' \t\n",
    "L'équipe était là, peut-être c’est TRÈS bien",
    "a\u00a0b x\x0by \u212aelvin e\u0301te\u0301 привет 世界",
    'quote " backslash \\u001f \x00\x1f\x7f\u2028 end\\',
    "go GO go go go go go",
    "<@1><@!1><@&2><#3><@><@2a> <@02>",
    "HTTP://WWW.Example.test.. http://www. https://www.www.a.test http://http://b http://...",
    "http://twice.test/a https://twice.test/b",
    "<:wave:7><a:Wave:7><:bad name:8><::9>",
    "long " * 20_000 + "tail",
]
_ATTACHMENTS = [
    None,
    " , ,",
    "https://f.test/a.PNG?x=1.jpg, b.png#c.gif,https://f.test/no_dot, archive.tar.gz,trailing.",
]


def _messages() -> list[dict]:
    """Build edge-case messages and a busy day whose five-minute steps hit every time threshold."""
    rng = random.Random(7)
    start = at("2024-11-02 18:00")
    users = ["1", "2", "3", "10", " 1", "", None]
    rows = [message(message=text, user_id="2") for text in _TEXTS]
    rows += [message(attachments=files, sent_at=None) for files in _ATTACHMENTS]
    rows += [
        dict.fromkeys(message()) | {"batch_no": batch_no} for batch_no in (0, 4, 11)
    ]
    for _ in range(400):
        step = rng.randrange(300)
        rows.append(
            message(
                sent_at=start
                + timedelta(minutes=5 * step, microseconds=rng.choice([0, 0, 0, 1])),
                channel=rng.choice(["general"] * 4 + ["quiet", "", None]),
                server_id=rng.choice(["900"] * 8 + ["", None]),
                server_name=rng.choice(["Attic"] * 12 + ["attic", "Cellar", "", None]),
                user_id=rng.choice(users),
                message=rng.choice(
                    [None, "pong", *(f"<@{user}> ping" for user in users[:4])]
                ),
                batch_no=rng.choice([3, 4, 5, 11][min(step // 80, 3) :]),
            )
        )
    for i in range(12):
        sent_at = at("2024-02-29 23:59") + timedelta(seconds=5 * i)
        text = ["spam", "Spam", "spam ", None][i % 4]
        rows.append(
            message(sent_at=sent_at, user_id="3", message=text, batch_no=3 + i % 3)
        )
    return rows + rows[::9] + [row | {"batch_no": 11} for row in rows[::7]]


def _message_log() -> list[dict]:
    dates = [
        "2024-01-31T23:30:00.123456-02:00",
        "2024-02-29 00:00:00",
        "2023-02-29",
        "2024",
        "",
    ]
    payloads = [
        None,
        None,
        b"",
        b"null",
        b"{}",
        b"[" + payload() + b"]",
        payload()[:-1],
        payload() + b" and more",
        payload() + payload(),
        payload().replace(b"hello", b"\xff\xfe"),
        payload().replace(b'"', b"'"),
        b" " + payload() + b"\n",
        payload(),
        payload(),
        payload(UserID=123456789012345678, Message=True),
        payload(UserID="", Message=None),
        payload(Message=None),
        payload(Message='é \U0001f600 \\ "'),
        *(payload(Date=date) for date in dates),
    ]
    return [
        {
            "log_partition": 9,
            "log_offset": 2**40 + 3 * position,
            "appended_at": at("2023-06-01") + timedelta(microseconds=position - 12),
            "payload": content,
        }
        for position, content in enumerate(payloads)
    ]


def _export_records() -> list[dict]:
    valid = "2024-01-15 12:00:00,general,900,Attic,2,,"
    files = {
        1: [
            valid,
            valid,
            valid,
            "",
            ",,,,,,",
            valid + ",",
            'a,b"b,c,d,e,f,g',
            valid,
            'a,b,c,d,e,"open',
        ],
        2: [
            "header",
            valid,
            'a,"b"x,c,d,e,f,g',
            "a,b\nb,c,d,e,f,g",
            ' a,"""","x,\r\ny",\\,#,"",g ',
        ],
        3: ["header only"],
        4: ["header", "a,b,c,d,e,f," + '"' + 'long "" text ' * 20_000 + '"'],
    }
    return [
        {"file_id": file_id, "record_no": record_no, "record_text": text}
        for file_id, records in files.items()
        for record_no, text in enumerate(records)
    ]


def _legacy_exports() -> list[dict]:
    valid = '"d","é","s","n","u","say \\"hi\\",\r\nback\\\\",""'
    files = [
        "",
        "header",
        f"{valid}\r\n{valid}\r\n\r\nbare, text,,,,,\r\n{valid}",
        f"header\r\n{valid[:-1]}",
    ]
    return [
        {"file_id": file_id, "file_bytes": text.encode("latin-1")}
        for file_id, text in enumerate(files)
    ]


def _members() -> list[dict]:
    columns = ("member_id", "member_name", "nickname", "joined_at", "role_list")
    rows = [
        ("1", "one", "Old", "2024-10-26 20:00:00", " mod , ,mod"),
        ("1", "one", "", "2024-10-28 00:00:00", None),
        ("2", "", None, "2024-02-30 00:00:00", " , "),
        ("3", "three", "B", "2024-01-01 00:00:00", "Bot"),
        ("3", "three", "A", "2024-01-01 00:00:00", "bot"),
        ("10", "ten", None, "2024-01-01", None),
        ("", "nobody", None, "2024-01-01 00:00:00", "mod"),
        (None, None, None, None, None),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _member_lines() -> list[dict]:
    lines = [
        "3;a header is skipped",
        "",
        "   ",
        ";;;;",
        '1;one;"a;b";2025;x;extra',
        '10;5" disk',
    ]
    return [
        {"file_id": 1, "line_no": n, "line_text": text} for n, text in enumerate(lines)
    ]


_EDGE_CASE_BUILDERS = {
    "messages": _messages,
    "message_log": _message_log,
    "export_records": _export_records,
    "legacy_exports": _legacy_exports,
    "members": _members,
    "member_lines": _member_lines,
    "stop_words": lambda: [
        {"word": word} for word in ("très", "Go", "pong", "pong", "ping\n")
    ],
}


def copy_with_edge_cases(sample_dir: Path, target_dir: Path) -> str:
    """Copy a dataset, appending edge-case rows to each table."""
    for name, build_rows in _EDGE_CASE_BUILDERS.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(build_rows(), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def copy_schema_only(sample_dir: Path, target_dir: Path) -> str:
    """Write empty tables with the same schemas as the sample dataset."""
    for name in _EDGE_CASE_BUILDERS:
        table = pq.read_schema(sample_dir / f"{name}.parquet").empty_table()
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)
