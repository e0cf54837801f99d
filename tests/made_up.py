"""Synthetic test data. All accounts, comments, malformed lines and corrupt files are fictitious."""

import gzip
import hashlib
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import zstandard

from coaudience.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}

EDGE_CASE_NAMES = [
    "",
    " ",
    "NULL",
    "007",
    "news",
    "News",
    "news ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5ewave",
    "\U0001f600grin",
]
COMMUNITIES = EDGE_CASE_NAMES + [f"forum{n}" for n in range(100)]
AUTHORS = [
    "[deleted]",
    "Helper",
    "helper",
    *EDGE_CASE_NAMES,
    *(f"user{n}" for n in range(90)),
]

DECEMBER_2021 = 1_638_316_800
JANUARY_2022 = 1_640_995_200
MARCH_2022 = 1_646_092_800
APRIL_2022 = 1_648_771_200
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    253_402_300_799,
    253_402_300_800,
    2**63 - 1,
    -(2**63),
    MARCH_2022,
]

EDGE_CASE_LINES = [
    "",
    " \t ",
    "\x00\x00",
    "null",
    "42",
    '"text"',
    "[]",
    "{}",
    "<html>error</html>",
    '[{"author":"x","subreddit":"y"}]',
    '{"author":"cut","subreddit":"sho',
    '{"author":"x","subreddit":"y"} trailing',
    '{"author":"x","subreddit":"y"}{"author":"z","subreddit":"y"}',
    '{"author":"x","subreddit":"y"},{"author":"z","subreddit":"y"}',
    '{"author":"x","subreddit":"y"}]',
    "{'author':'x','subreddit':'y'}",
    '  {"author":"padded","subreddit":"news"}\t',
    '{"Author":"x","SUBREDDIT":"y"}',
    '{"quoted":{"author":"inner","subreddit":"inner"},"subreddit":"news"}',
    '{"author":null,"subreddit":null}',
    '{"author":12,"subreddit":true,"body":{"a":[1,2]},"id":[]}',
    '{"author":"","subreddit":"","":1,"say \\"x\\"":"1","\\u0061wards":[]}',
    '{"author":"n","score":"-7","gilded":"+7","created_utc":" 7","retrieved_on":7.0}',
    '{"author":"n","subreddit":"n","score":9223372036854775808,"gilded":"-9223372036854775808"}',
    '{"author":"n","subreddit":"n","score":"7\\n","gilded":true,"controversiality":"007"}',
    '{"author":"b","edited":"true","stickied":"true","can_gild":1,"is_submitter":[]}',
    '{"author":"b","subreddit":"b","edited":"12","stickied":{"x":true},"can_gild":"","score":3}',
    '{"author":"b","subreddit":"b","edited":0}',
    '{"author":"b","subreddit":"b","edited":1.5e9}',
    '{"edited":{"at":[1]},"stickied":[[true],{"a":1}],"author":"b","subreddit":"b"}',
]


def write_tables(data_dir, **tables):
    """Write each list of dicts as a Parquet table in ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            {column: ARROW_TYPES[data_type] for column, data_type in columns}
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _skewed_choice(rng, values):
    return values[int(len(values) * rng.random() ** 2)]


def _comment(rng, comment_index):
    author = _skewed_choice(rng, AUTHORS)
    community_offset = AUTHORS.index(author)
    use_any_community = author in ("[deleted]", "Helper") or rng.random() < 0.25
    base_timestamp = rng.choice(
        [DECEMBER_2021, JANUARY_2022, MARCH_2022 + 86_400, APRIL_2022]
    )
    comment = {
        "id": (
            f"c{comment_index}" if rng.random() < 0.9 else rng.choice(EDGE_CASE_NAMES)
        ),
        "author": author,
        "body": rng.choice(
            ["", "[removed]", "héllo\r\n\U0001f600", "long " * 20, "long " * 21]
        ),
        "created_utc": base_timestamp + 900 * rng.randrange(-4, 8) + rng.randrange(2),
        "edited": rng.random() < 0.1,
        "link_id": f"t3_{_skewed_choice(rng, range(60))}",
        "retrieved_on": rng.randrange(3),
        "score": rng.randrange(-1, 2),
        "subreddit": (
            _skewed_choice(rng, COMMUNITIES)
            if use_any_community
            else COMMUNITIES[community_offset + rng.randrange(4)]
        ),
    }
    comment["subreddit_id"] = f"t5_{comment['subreddit'].lower().strip()}"
    if rng.random() < 0.04:
        comment |= {
            "created_utc": rng.choice(EDGE_CASE_TIMESTAMPS),
            "subreddit_id": "t5_moved",
        }
    return {field: value for field, value in comment.items() if rng.random() > 0.03}


def zstd(content, window_log=20):
    """Compress ``content`` into a streaming Zstandard frame that declares a ``2**window_log``-byte window."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, window_log=window_log
    )
    compressor = zstandard.ZstdCompressor(compression_params=parameters).compressobj()
    return compressor.compress(content) + compressor.flush()


def make_archive_row(file_name, payload, listed_sha256=None):
    return {
        "file_name": file_name,
        "archive_month": "2022-01",
        "listed_sha256": listed_sha256,
        "payload": payload,
    }


def make_edge_case_tables():
    """Build small tables with nulls, duplicates, ties, edge-case names and timestamps, and disconnected components."""
    rng = random.Random(7)
    comments = [_comment(rng, n) for n in range(1100)]
    comments += [{}, {}, *rng.sample(comments, 40)]
    comments += [
        {"id": f"h{n}", "author": "hermit", "subreddit": "cave"} for n in range(4)
    ]
    comments += [
        {"id": f"i{n}", "author": "sailor", "subreddit": f"isle{n % 2}"}
        for n in range(4)
    ]
    recrawls = [_comment(rng, rng.randrange(1400)) for _ in range(300)]
    recrawls += [
        {},
        {"id": "i0", "author": "[deleted]"},
        *rng.sample(recrawls + comments, 30),
    ]
    parent_rng = random.Random(8)
    for row in filter(None, comments):
        parent_id = f"t1_c{_skewed_choice(parent_rng, range(1400))}"
        row["parent_id"] = parent_rng.choice(
            [parent_id] * 6 + [None, "t3_c1", "T1_c1", "t1_", "t1x1"]
        )

    lines = [json.dumps(row, ensure_ascii=rng.random() < 0.5) for row in comments[:300]]
    lines += EDGE_CASE_LINES + lines[:10]
    gzip_payload = gzip.compress("\n".join(lines[:100]).encode())
    topics = ["art", "Art", "", "sport", None]
    return {
        "forum_comments": comments,
        "comment_recrawls": recrawls,
        "archive_lines": [
            dict(
                line_id=n,
                file_name=f"{n % 3}.json",
                archive_month=f"2021-1{n % 2}",
                line=line,
            )
            for n, line in enumerate(lines)
        ],
        "archive_files": [
            make_archive_row(
                "first.json.gz", gzip_payload, hashlib.sha256(gzip_payload).hexdigest()
            ),
            make_archive_row("rest.json.zst", zstd("\n".join(lines[100:]).encode())),
            make_archive_row("cut.json.gz", gzip_payload[:-20]),
        ],
        "author_labels": [
            {
                "author": rng.choice(AUTHORS),
                "is_bot": rng.choice([True, False, False, None]),
            }
            for _ in range(120)
        ],
        "community_labels": [
            {"subreddit": rng.choice(COMMUNITIES), "topic": rng.choice(topics)}
            for _ in range(120)
        ],
        "excluded_authors": [
            {"author": name}
            for name in ["[deleted]", "[deleted]", "Helper", "", None, "USER1"]
        ],
    }
