"""Generate a small dataset of edge cases, skewed so that a third of each log belongs to one post.

All data is synthetic, including the deliberately malformed messages and corrupt files.
"""

from __future__ import annotations

import base64
import csv
import io
import json
import math
import random
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pictopic import schemas
from pictopic.queries.dataset import TABLE_SCHEMAS
from tests import by_hand
from tests.helpers import TAXONOMY, make_text_png, png, utc

START = utc(2024, 8, 3)
TOPIC_WORDS = {
    "goals": ["goal", "TEAM", "3.5"],
    "hoops": ["goal", "dunk", "TEAM"],
    "films": ["sequel", "café", "o.k."],
    "Votes": ["vote", "VOTE!", "voters", "U.S."],
    "cats": ["cat", "can’t", "e-mail"],
}
FILLER_WORDS = [
    "the",
    "The",
    "of",
    "null",
    "NA",
    "other",
    '"hi",',
    "a\\b",
    "猫",
    "\U0001f600",
    "1,000",
    "e\u0301",
    "",
]
WORD_SEPARATORS = [" "] * 8 + ["  ", "\t", "\n", "\r\n", "\u00a0"]
COMMUNITIES = [*TOPIC_WORDS] * 4 + ["votes", "goals ", "", None]
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
CATEGORIES = ["sport", "ent", "pol", "oth"] * 5 + ["Pol", "misc", "", "zz", None]
URL_SUFFIXES = ["a.png"] * 4 + [
    "b.v2.PNG?x=1.2#y",
    "gallery/c",
    "",
    "d e.jp g",
    "f.png;v=1",
    "g.p%20n+g",
    "h.a:b",
]
TIMESTAMP_STRINGS = [
    "2023-09-18T12:34:56.789+0200",
    "2024-02-29T23:59:59.999-0930",
    "2024-08-04T00:00:00.000Z",
    "1722729600000",
    "-1",
    None,
    "",
    " 1722729600000",
    "2023-02-29T00:00:00.000Z",
    "2024-08-04T00:00:00Z",
    "2024-08-04T00:00:00.000+02:00",
    "999999999999999999999",
    "253402300800000",
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"oops",
    b"null",
    b"[1, 2]",
    b'{"id": "unwrapped"}',
    b'{"document": "text"}',
    b'{"document": [{"id": "in a list"}]}',
    b'[{"document": {"id": "in a list"}}]',
    b'{"Document": {"id": "wrong case"}}',
    b'{"document": {}}',
    b'{"document": {"id": null}}',
    b'{"document": {"id": "cut"}',
    b'{"document": {"id": "trailed"}} and more',
    b'{"document": {"id": "twice"}}{"document": {"id": "twice"}}',
    b'{"document": {"id": "\xff"}}',
    b'{"document": {"id": "nan", "score": NaN}}',
    b"{'document': {'id': 'quotes'}}",
]
WRONG_TYPE_VALUES = [4.0, "4", "", 2**31, 10**30, True, [1], {"id": "inner"}]


def _make_images() -> list[bytes]:
    rng = np.random.default_rng(0)
    valid_images = [
        make_text_png("vote VOTE!", " goal"),
        make_text_png("", "cat"),
        make_text_png("sequel "),
        make_text_png(""),
    ]
    for shape in [
        (1, 1, 1),
        (5, 3, 1),
        (4, 4, 3),
        (3, 6, 4),
        (2, 4000, 3),
        (1078, 5, 1),
        (3, 801, 4),
    ]:
        valid_images.append(
            png(
                rng.integers(0, 256, shape),
                filters=(2, 1, 0, 2) if shape[1] > 10 else (4, 3, 2, 1, 0),
            )
        )
    corrupt_images = [
        b"",
        b"<html>",
        b"GIF89a",
        b"\xff\xd8\xff\xe0",
        b"RIFF\n\0\0\0WEBP",
        b"BM",
        valid_images[0][:-20],
        valid_images[0][:7],
    ]
    return valid_images * 3 + corrupt_images


class _TableGenerator:
    def __init__(self) -> None:
        self.random = random.Random(7)
        self.pick = self.random.choice
        self.pictures = _make_images()
        self.ids = [
            "007",
            "7",
            "1e3",
            "",
            " ",
            "_hidden",
            "a/b",
            "é",
            *(f"p{i}" for i in range(130)),
        ]
        self.links = [
            f"https://h{i}.example/{self.pick(URL_SUFFIXES)}" for i in range(60)
        ]
        self.link_of = {
            post_id: self.pick([*self.links, None]) for post_id in ["pinned", *self.ids]
        }

    def post_id(self) -> str:
        return self.pick(["pinned", self.pick(self.ids), self.pick(self.ids)])

    def text(self, subreddit: str | None) -> str | None:
        words = (
            TOPIC_WORDS.get(subreddit, ["cat"]) * 3
            + FILLER_WORDS
            + [f"w{self.random.randrange(40)}"]
        )
        raw_text = "".join(
            self.pick(words) + self.pick(WORD_SEPARATORS)
            for _ in range(self.random.randrange(1, 7))
        )
        return self.pick([raw_text] * 3 + [raw_text.strip()] * 8 + [None, "", " "])

    def post(self) -> dict:
        post_id = self.post_id()
        subreddit = self.pick(COMMUNITIES)
        url = self.pick([self.link_of[post_id]] * 4 + [self.pick(self.links)])
        created_utc = START.timestamp() + self.random.randrange(40) * 43_200.25
        return {
            "id": post_id,
            "subreddit": subreddit,
            **{field: self.text(subreddit) for field in schemas.TEXT_FIELDS},
            "score": self.pick(
                [self.random.randrange(-5, 500)] * 8 + [None, 2**31 - 1]
            ),
            "num_comments": self.pick([0, 3, 12, 2**31 - 1] * 3 + [None]),
            "created_utc": self.pick(
                [created_utc] * 20
                + NULL_AND_NON_FINITE_VALUES
                + [created_utc * 1000, 1e17, -1.5, 0.0]
            ),
            "upvote_ratio": self.pick(
                [0.25, 0.85, 1.0, 1e-7] * 5 + NULL_AND_NON_FINITE_VALUES
            ),
            "author": self.pick(["ann", "NA", " bo ", "#x", ""] * 3 + [None]),
            "url": url,
            "img_filename": by_hand.build_asset_filename(post_id, url),
            "img_url": f"store/{post_id}",
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def submissions(self) -> list[dict]:
        rows = []
        for i in range(400):
            post = self.post()
            rows.append(
                post
                | {
                    "feed_seq": i * 3 - 50,
                    "fetched_at": START + timedelta(hours=i),
                    "subreddit": self.pick(
                        [{"display_name": post["subreddit"]}] * 20 + [None]
                    ),
                    "author": self.pick([{"name": post["author"]}] * 5 + [None]),
                    "is_self": self.pick([False] * 10 + [None, True]),
                    "is_video": self.pick([False] * 10 + [None, True]),
                    "post_hint": self.pick(
                        ["image", None] * 10 + ["link", "Image", ""]
                    ),
                }
            )
        return self.with_copies(rows)

    def remote_assets(self) -> list[dict]:
        statuses = [200] * 12 + [404, 204, None]
        bodies = [*self.pictures, None]
        urls = self.links[5:]
        return [
            {
                "url": url,
                "http_status": self.pick(statuses),
                "content": self.pick(bodies),
            }
            for url in urls
        ]

    def image_files(self) -> list[dict]:
        asset_names = {
            by_hand.build_asset_filename(post_id, url)
            for post_id, url in list(self.link_of.items())[:60]
            if url
        }
        timestamps = [START + timedelta(hours=hours) for hours in range(0, 400, 50)] + [
            utc(1969, 12, 31)
        ]
        file_names = [
            *sorted(asset_names),
            "orphan one.png",
            ".dotted",
            "100%.png",
            "escaped@x@",
            "[a]{b}*?.png",
        ]
        return [
            {
                "file_name": name,
                "modified_at": self.pick(timestamps),
                "content": self.pick(self.pictures),
            }
            for name in file_names
        ]

    def archive_posts(self) -> list[dict]:
        rows = [self.post() | {"row_no": i * 7 - 20} for i in range(240)]
        rows[0]["selftext"] = "a.b " * 9_000 + "x" * 1_001
        return rows

    def archive_files(self) -> list[dict]:
        columns = schemas.ARCHIVE.names
        headers = [columns] * 8 + [
            columns[:-1],
            columns[::-1],
            ["id"],
            columns[1:],
            [*columns, "flair"],
            [*columns, "id"],
        ]
        contents = ["", "\n", ",".join(columns)]
        for _ in range(60):
            header, buffer = self.pick(headers), io.StringIO()
            line_terminator = self.pick(["\n", "\r\n"])
            quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            posts = [
                by_hand.without_non_finite(self.post())
                for _ in range(self.random.randrange(5))
            ]
            invalid_fields = self.pick(
                [{}] * 9
                + [
                    {"score": "4.0"},
                    {"score": 2**31},
                    {"upvote_ratio": "NaN"},
                    {"score": " 1"},
                ]
            )
            records = [
                [(post | invalid_fields).get(name) for name in header] for post in posts
            ]
            csv.writer(
                buffer, lineterminator=line_terminator, quoting=quoting
            ).writerows([header, *records])
            contents.append(
                buffer.getvalue()
                + self.pick([""] * 9 + ["\n\r\n", "a,b\n", "," * 13 + '"cut off'])
            )
        return [
            {"file_name": f"part {i}.csv", "content": content}
            for i, content in enumerate(contents)
        ]

    def messages(self, inline: bool) -> list[dict]:
        values = list(MALFORMED_MESSAGES)
        for _ in range(260):
            document = by_hand.build_message_document(self.post())
            if inline:
                payload = base64.b64encode(image := self.pick(self.pictures)).decode()
                malformed_payloads = [
                    None,
                    base64.encodebytes(image).decode(),
                    f"data:,{payload}",
                    payload[:-1],
                    "a===",
                    "=abc",
                ]
                document["image_base64"] = self.pick([payload] * 8 + malformed_payloads)
            if self.random.random() < 0.3:
                document[
                    self.pick(["score", "num_comments", "created_utc", "upvote_ratio"])
                ] = self.pick(WRONG_TYPE_VALUES)
            document |= self.pick(
                [{}] * 15
                + [{"title": 12}, {"title": {"a": [True]}}, {"id": 7}, {"ID": "x"}]
            )
            fields = self.random.sample(
                list(document.items()), len(document) - self.pick([0, 0, 0, 1])
            )
            values.append(
                json.dumps(
                    {"document": dict(fields)}, ensure_ascii=self.pick([True, False])
                ).encode()
            )
        self.random.shuffle(values)
        timestamps = [START + timedelta(hours=hours) for hours in range(0, 400, 50)] + [
            utc(1969, 12, 31)
        ]
        delays = [
            timedelta(0),
            timedelta(hours=1),
            timedelta(hours=-1),
            timedelta(hours=1, microseconds=1),
        ]
        records = [
            {
                "partition_no": i % 2,
                "offset_no": i // 2,
                "broker_ts": self.pick(timestamps) + self.pick(delays),
            }
            | {"msg_key": self.pick([None, b"key"]), "msg_value": value}
            for i, value in enumerate(values)
        ]
        return self.with_copies(records)

    def post_messages(self) -> list[dict]:
        return self.messages(inline=False)

    def inline_messages(self) -> list[dict]:
        return self.messages(inline=True)

    def served(self) -> dict:
        post = self.post()
        labels = {
            "predicted_category": self.pick(CATEGORIES),
            "ground_truth_category": self.pick(CATEGORIES),
        }
        return (
            post
            | labels
            | {"all_text": self.pick([by_hand.all_text(post)] * 3 + [None, "of the"])}
        )

    def served_posts(self) -> list[dict]:
        timestamps = [START + timedelta(minutes=570 * step) for step in range(45)] + [
            None,
            utc(2024, 8, 19, 17, 45),
        ]
        rows = [
            self.served() | {"id": post_id, "created_timestamp": self.pick(timestamps)}
            for post_id in self.ids[:110]
        ]
        rows[0]["title"], rows[1]["title"] = "\U0001f600" * 256, "x" * 257
        rows[2] |= {"all_text": "a.b" * 12_000 + " vote", "predicted_category": "pol"}
        return rows

    def serving_writes(self) -> list[dict]:
        rows = []
        for i in range(200):
            written_at = START + timedelta(hours=i)
            created_timestamp = (
                written_at - timedelta(hours=self.pick([0, 1, 24, 25, 90]))
            ).strftime("%Y-%m-%dT%H:%M:%S.000+0000")
            write_fields = {
                "write_seq": i * 2 - 9,
                "written_at": written_at,
                "id": self.pick([self.post_id()] * 15 + [None]),
            }
            rows.append(
                self.served()
                | write_fields
                | {
                    "created_timestamp": self.pick(
                        [created_timestamp] * 25 + TIMESTAMP_STRINGS
                    )
                }
            )
        return self.with_copies(rows)

    def communities(self) -> list[dict]:
        return [community._asdict() for community in TAXONOMY.communities]

    def stop_words(self) -> list[dict]:
        return [{"word": word} for word in ("the", "of", "a")]

    def model_weights(self) -> list[dict]:
        tokens = [
            word.lower()
            for words in [*TOPIC_WORDS.values(), FILLER_WORDS]
            for word in words
        ]
        buckets = [-1, *sorted({by_hand.bucket(token) for token in tokens})]
        return [
            {"bucket_no": bucket, "idf": self.pick([0.5, 1.0, 2.0])}
            | {
                f"w_{category}": self.random.randrange(-2, 3) / 4
                for category in by_hand.CATEGORIES
            }
            for bucket in buckets
        ]


def write_table(
    data_dir: Path, table_name: str, rows: list[dict], n_files: int = 1
) -> None:
    """Write rows to the named Parquet table, split across ``n_files`` files."""
    (data_dir / f"{table_name}.parquet").mkdir()
    for part in range(n_files):
        table = pa.Table.from_pylist(
            rows[part::n_files], to_arrow_schema(TABLE_SCHEMAS[table_name])
        )
        pq.write_table(
            table, data_dir / f"{table_name}.parquet" / f"part-{part}.parquet"
        )


def write_tables(data_dir: Path) -> None:
    """Generate and write every table, with rows in random order and split across several files."""
    generator = _TableGenerator()
    for table_name in TABLE_SCHEMAS:
        rows = getattr(generator, table_name)()
        write_table(
            data_dir, table_name, generator.random.sample(rows, len(rows)), n_files=3
        )
