"""Generate a small discussion-site dataset with a high rate of edge cases.

All data is synthetic, including the malformed response bodies. It contains type mismatches, tied
timestamps, timestamps on window boundaries, duplicate IDs, and cycles in cursor chains and parent
references. It is also skewed: one post and one author account for about a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from threadlake import schemas

POST_IDS = [f"p{n:02}" for n in range(56)] + ['say "hi"', "a,b", "P01", "é"]
ARCHIVED_IDS = [
    *POST_IDS[:30],
    *POST_IDS[50:],
    *(f"old{n}" for n in range(40)),
    " x ",
    " ",
]
AUTHOR_IDS = [f"a{n:02}" for n in range(20)] + ["", "\U0001f642", "～"]
COMMUNITY_IDS = ["c1", "c2", "c3", "c4", "C1", "\U0001f642", "～"]
TEXTS = [
    "",
    "[deleted]",
    '{"a": 1}',
    "false",
    'q"]}{"id": \\',
    "line\nbreak",
    "Éte ete été",
    "x1y",
]
INVALID_VALUES = [
    None,
    7,
    1.0,
    True,
    [],
    [1, {"id": "x"}],
    {},
    {"id": {"id": 2}},
    "12",
    "",
]
FLAGS = [
    True,
    1,
    0,
    2,
    1.0,
    0.5,
    -1,
    "TRUE",
    "t",
    "Yes",
    "y",
    " true",
    "true\n",
    "1.0",
    "",
]
FLAGS += [None, []]
DELETED_AT = ["", "\u00a0\t", "removed", "2025-03-01T00:00:00Z"]
MALFORMED_BODIES = [
    None,
    "",
    "<html>\n",
    '{"post": {"id": "p0',
    "{'id': 'a'}",
    "[]",
    "5",
    '{"a": NaN}',
]
MALFORMED_BODIES += [
    '{"id": "p01"} x',
    '{"id": "p01"},{"id": "p02"}',
    '{"id": "p01",}',
    '"{}"',
]
DELAYS = [timedelta(hours=hours) for hours in (0, 0.5, 1, 3, 6, 24, 30, 48, 100, 200)]
DELAYS += [timedelta(microseconds=-1), timedelta(hours=48, microseconds=1)]
AUTHOR_SCHEMA = {
    "id": "string",
    "fetch_at": "timestamp",
    "name": "string",
    "description": "string",
    "avatar_url": "string",
    "karma": "bigint",
    "follower_count": "bigint",
    "following_count": "bigint",
    "is_claimed": "boolean",
    "is_active": "boolean",
    "created_at": "string",
    "last_active": "string",
    "deleted_at": "string",
}
COMMUNITY_SCHEMA = {
    "id": "string",
    "fetch_at": "timestamp",
    "name": "string",
    "display_name": "string",
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Generate all ten tables and write them to ``output_dir`` as Parquet."""
    generator = _SiteDataGenerator(seed)
    tables = {
        "post_id_lines": (schemas.ID_LINES, generator.id_lines()),
        "fetch_status": (schemas.LEDGER, generator.ledger()),
        "raw_posts": (schemas.RAW_POSTS, generator.raw_posts()),
        "raw_comments": (schemas.RAW_COMMENTS, generator.raw_comments()),
        "api_responses": (schemas.RESPONSES, generator.responses()),
        "archive_posts": (schemas.ARCHIVE_POSTS, generator.archive_posts()),
        "archive_comments": (schemas.ARCHIVE_COMMENTS, generator.archive_comments()),
        "archive_post_authors": (AUTHOR_SCHEMA, generator.archive_authors()),
        "archive_comment_authors": (AUTHOR_SCHEMA, generator.archive_authors()),
        "archive_communities": (COMMUNITY_SCHEMA, generator.archive_communities()),
    }
    for name, (schema, rows) in tables.items():
        generator.shuffle(rows)
        pq.write_table(create_arrow_table(schema, rows), output_dir / f"{name}.parquet")


class _SiteDataGenerator(random.Random):
    def mostly(self, default, *alternatives, share=0.88):
        return default if self.random() < share else self.choice(alternatives)

    def hot(self, values):
        return self.mostly(values[0], *values, share=0.3)

    def fetch_time(self):
        return datetime(2025, 3, 12, tzinfo=UTC) + timedelta(
            hours=12 * self.randrange(8)
        )

    def post_time(self, post_id):
        # Start near the North American spring daylight saving time (DST) transition.
        return datetime(2025, 3, 8, tzinfo=UTC) + timedelta(
            hours=3 * POST_IDS.index(post_id)
        )

    def archive_time(self):
        days = self.choice([0, 1, 6, 7, 20, 21, 22])
        quarter_hours = self.randrange(9)
        offset = timedelta(days=days, minutes=15 * quarter_hours)
        return self.mostly(datetime(2025, 2, 2, 23, tzinfo=UTC) + offset, None)

    def spell(self, timestamp):
        tz = timezone(timedelta(minutes=self.choice([0, 330, -420])))
        iso_timestamp = timestamp.astimezone(tz).isoformat().replace("+00:00", "Z")
        return self.mostly(iso_timestamp, "soon", None)

    def spoil(self, payload):
        """Corrupt a payload by randomly dropping keys and injecting values of the wrong type."""
        retained_fields = {
            key: value for key, value in payload.items() if self.random() < 0.96
        }
        return {
            key: self.mostly(value, *INVALID_VALUES, share=0.95)
            for key, value in retained_fields.items()
        }

    def shared_keys(self, created_at):
        author_id = self.hot(AUTHOR_IDS)
        author = {
            "id": self.mostly(author_id, *AUTHOR_IDS),
            "name": self.mostly("name", *TEXTS),
            "karma": self.mostly(self.randrange(-3, 9), 2**53 + 1),
            "isClaimed": self.mostly(True, False),
            "deletedAt": self.mostly(None, *DELETED_AT, share=0.6),
            "badges": ["new"],
        }
        return {
            "author_id": author_id,
            "author": self.spoil(author),
            "created_at": self.spell(created_at),
            "content": self.choice(TEXTS),
            "upvotes": self.randrange(4),
            "downvotes": self.randrange(2),
            "is_deleted": self.mostly(False, *FLAGS, share=0.5),
        }

    def post_response(self, post_id):
        community = {
            "id": self.hot(COMMUNITY_IDS),
            "name": self.choice("mn"),
            "rules": {"a": 1},
        }
        community |= {
            "display_name": self.mostly("M", None),
            "description": self.choice(TEXTS),
        }
        post_fields = {
            "title": self.choice(TEXTS),
            "comment_count": self.randrange(9),
            "hot_score": 0.5,
        }
        post_fields |= {
            "url": "https://link.example/",
            "community": self.spoil(community),
        }
        post = self.spoil(self.shared_keys(self.post_time(post_id)) | post_fields) | {
            "id": post_id
        }
        return self.mostly({"post": post}, post)

    def comment(self, post_id, parent_id=None, chain=0):
        comment_id = f"k{self.randrange(500)}"
        replies = [
            self.comment(post_id, comment_id)
            for _ in range(self.choice([0, 0, 0, 1, 2]))
        ]
        if chain:
            replies.append(self.comment(post_id, comment_id, chain - 1))
        if self.random() < 0.15:
            replies.insert(
                0, self.choice([None, 3, '{"id": "quoted"}', [{"id": "listed"}]])
            )
        comment = self.shared_keys(self.post_time(post_id) + self.choice(DELAYS))
        comment |= {"id": comment_id, "parent_id": parent_id, "collapsed": True}
        comment |= {"post_id": self.mostly(post_id, *POST_IDS), "replies": replies}
        comment = self.spoil(comment)
        return (
            comment | {"replies": replies, f"level_{chain}": chain}
            if chain
            else comment
        )

    def id_lines(self):
        templates = ['"{}"', '" {} ",x', '"\u00a0{}\u3000","a, ""b"""']
        lines = [
            self.choice(templates).format(post_id.replace('"', '""'))
            for post_id in POST_IDS[10:]
        ]
        lines += [
            "",
            " ",
            '""',
            ",p01",
            "post_id",
            "\tp00",
            "p00,1,2",
            "#p02",
            "p20",
            "p\\21",
        ]
        return list(enumerate(lines))

    def ledger(self):
        return [
            (post_id, self.randrange(2), self.mostly(0, 1, share=0.7))
            for post_id in POST_IDS[1:40]
        ]

    def raw_posts(self):
        stored_ids = POST_IDS[:45]
        return [
            (post_id, self.fetch_time(), json.dumps(self.post_response(post_id)))
            for post_id in stored_ids
        ]

    def raw_comments(self):
        rows = []
        for index in range(130):
            post_id = self.hot(POST_IDS)
            comment = self.comment(post_id, chain=self.mostly(0, 6, 13, share=0.95))
            comment |= {"id": f"k{index}", "post_id": self.mostly(post_id, None)}
            rows.append(
                (
                    comment["id"],
                    comment["post_id"],
                    self.fetch_time(),
                    json.dumps(comment),
                )
            )
        return rows

    def page(self, post_id, cursor):
        next_cursor = self.mostly(
            str(int(cursor or 0) + 1), None, "", 0, "0", 1, "1", share=0.7
        )
        page = {
            "comments": [
                self.mostly(self.comment(post_id), None, {"id": 0}) for _ in range(2)
            ],
            "has_more": self.choice(
                [True, True, "false", 1, [0], False, 0, 0.0, "", [], {}]
            ),
            "next_cursor": next_cursor,
        }
        return self.spoil(page)

    def responses(self):
        rows = []
        for response_id in range(420):
            post_id, cursor = self.hot(POST_IDS), None
            kind = self.mostly("comments", "post", share=0.7)
            if kind == "post":
                other_post = self.post_response(self.choice(POST_IDS))
                invalid_payloads = (
                    {"post": None, "id": post_id},
                    {"post": {"id": 0}},
                    {"id": ""},
                    {"id": 5},
                )
                payload = self.mostly(
                    self.post_response(post_id),
                    other_post,
                    *invalid_payloads,
                    share=0.7,
                )
            else:
                cursor = self.choice([None, None, "1", "1", "2", "3", "0"])
                payload = self.page(post_id, cursor)
            raw_body = self.mostly(
                json.dumps(payload, indent=self.choice([None, 1])) + "\n",
                *MALFORMED_BODIES,
            )
            fetched_at = self.fetch_time() + timedelta(
                seconds=self.choice([0, 300, 600.000001])
            )
            rows += [
                (response_id, kind, post_id, cursor, fetched_at, raw_body)
            ] * self.mostly(1, 2, 3)
        return rows

    def archive_posts(self):
        return [
            (
                *(post_id, self.fetch_time(), self.mostly(self.hot(AUTHOR_IDS), None)),
                *(
                    self.archive_time(),
                    self.mostly(self.choice(TEXTS), None),
                    self.choice(TEXTS),
                ),
                *(
                    self.mostly(None, "not a url"),
                    self.mostly(self.randrange(3), None),
                    0,
                    1,
                ),
                *(self.mostly(self.hot(COMMUNITY_IDS), None), "name", None),
            )
            for post_id in ARCHIVED_IDS
        ]

    def archive_comments(self):
        rows_by_key = {}
        for index in [*range(300), *self.sample(range(300), 40)]:
            post_id = POST_IDS[0 if index < 100 else index // 6]
            nearby_ids = (f"k{index + offset}" for offset in (-3, -2, 0, 1))
            parent_id = self.mostly(
                f"k{index - 1}", *[None] * 6, "gone", *nearby_ids, share=0.5
            )
            key = (f"k{index}", self.fetch_time())
            rows_by_key[key] = (
                *(*key, self.mostly(post_id, None, "x"), parent_id),
                *(self.mostly(self.hot(AUTHOR_IDS), None), self.archive_time()),
                self.mostly(self.choice(TEXTS), None),
                *(self.mostly(2, None), self.mostly(1, None)),
            )
        return [*rows_by_key.values(), *self.sample(list(rows_by_key.values()), 20)]

    def archive_authors(self):
        return [
            (
                author_id,
                self.fetch_time(),
                self.choice(TEXTS),
                None,
                None,
                self.randrange(9),
            )
            + (None,) * 7
            for author_id in self.sample([*AUTHOR_IDS, "silent"], 18)
        ]

    def archive_communities(self):
        known_ids = COMMUNITY_IDS[:5]
        return [
            (community_id, self.fetch_time(), self.mostly("n", None), None)
            for community_id in known_ids
        ]
