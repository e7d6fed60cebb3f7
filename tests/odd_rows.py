"""A small edge-case dataset: nulls, duplicates, ties, malformed JSON, boundary values, hot keys.

All accounts and texts, including the deliberately corrupted ones, are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import timestamp_at, create_topic_record

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

USERS = [None, "", "ann", "Ann", "ann ", "bo@host.example", "cy", "dee", *["bot"] * 4]
LANGUAGES = [None, "", "en", "en", "en", "EN", "en-GB", "fr", "und", "ja"]
TAGS = [
    None,
    "",
    "AI",
    "ai",
    " ai",
    "Été",
    "été",
    "data",
    'a,"b"',
    "x\ny",
    "猫",
    "🌊",
    "ｚ",
    "run",
]
COUNTS = [None, 0, 0, 1, 2, 7, 7, 90, 2**31 - 1]
PROBABILITIES = [
    None,
    float("nan"),
    -0.2,
    0.0,
    0.07,
    0.29,
    0.45,
    0.49,
    0.5,
    0.55,
    0.57,
    1.0,
    1.5,
]
TEXTS = [
    None,
    "",
    "   ",
    "the and of",
    "Again and AGAIN: big DATA, data_lake, (cloud)",
    "Un café d'été! I don't can't",
    "good good good day http://a.example/@nobody?x=1 #Spark @Ann",
    f"http{NO_BREAK_SPACE}joined HTTP://kept http @ # é#a mail@host.example",
    "@bot @cy, @bo@host.example. @ghost @ann!",
    "@Dee sad bad\nnews 100% a_b 3.5 :(",
    'quote " backslash \\ tab \t 🌊 e\N{COMBINING ACUTE ACCENT}',
    "猫がいる",
    "long " * 3000 + "spark",
]
HTML_BODIES = [
    "<p>AI &amp; data</p><p>next</p>",
    "one<br>two<br />three<br\n/>four<BR>five<br class='x'>cloud",
    "a <b\nc> d <e\rf> g < h",
    "&lt;b&gt; &amp;lt; &quot;&#39; spark",
    "&nbsp; &notit; &copy &zorp; &#x1F30A; &#8364; &#100;ata &amp;amp; R&D &",
    f"{NO_BREAK_SPACE}\N{IDEOGRAPHIC SPACE} padded rain \n",
    "<a href='https://data.example'>no keyword</a>",
    "<" * 5000 + "data",
    "",
]
INVALID_TIMESTAMPS = [
    "",
    "12:00",
    "2025",
    "2025-02-30T10:15:00Z",
    "31/03/2025",
    "soon",
    "2025-03-03Z",
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    "keep-alive",
    "17",
    "null",
    '"text"',
    '[{"id": "7"}]',
    '{"id": "8", "content": "cut off',
    '{"id": "9"} trailing',
    '{"id": "10"}{"id": "11"}',
    '{"id": "12"}, {"id": "13"}',
    "{'id': '14'}",
    '{"id": "15", "hashtags": [tru], "tags": [tru]}',
]
EDGE_CASE_JSON_OBJECTS = [
    "{}",
    ' {"id" : 21}\n',
    '{"id": "22", "extra": {"k": 1, "k": 2}, "a.b": [1.5]}',
]


def generate_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every input table."""
    rng = random.Random(7)
    posts = _generate_posts(rng)
    return {
        "status_feed": _generate_deliveries(rng),
        "post_messages": _generate_messages(rng),
        "stored_posts": posts,
        "post_scores": _generate_scores(rng, posts),
        "labelled_lines": [
            {"line_no": n, "line": line} for n, line in enumerate(CSV_LINES)
        ],
        "labelled_posts": _generate_examples(rng),
        "holdout_scores": _generate_holdout(rng),
        "filter_profiles": PROFILES,
    }


def _generate_posts(rng: random.Random) -> list[dict]:
    def generate_timestamp() -> datetime | None:
        typical = timestamp_at(
            days=rng.choice([0, 0, 0, 1, 2, 6, 7, 8, 21]),
            minutes=20 * rng.randrange(72),
        )
        pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC)
        return rng.choice(
            [None, pre_epoch, timestamp_at(microseconds=-1), *[typical] * 12]
        )

    posts = [
        {
            "id": rng.choice([None, "", *[str(rng.randrange(150))] * 12]),
            "created_at": generate_timestamp(),
            "username": rng.choice(USERS),
            "user_id": rng.choice([None, "1", "None"]),
            "lang": rng.choice(LANGUAGES),
            "content_txt": rng.choice(TEXTS),
            "content_html": rng.choice([None, *HTML_BODIES[:3]]),
            "hashtags": rng.choice(
                [None, *[rng.choices(TAGS, k=rng.randrange(5))] * 5]
            ),
            "favourites": rng.choice(COUNTS),
            "reblogs": rng.choice(COUNTS),
        }
        for _ in range(240)
    ]
    many_tag_posts = [
        {
            "id": f"wide{start}",
            "hashtags": [f"t{n}" for n in range(start, start + n_tags)],
        }
        for start, n_tags in [(0, 40), (25, 30), (33, 30), (90, 12)]
    ]
    chained_posts = [
        {"id": f"link{n}", "hashtags": [f"c{n // 2}", f"c{n // 2 + 1}"]}
        for n in range(60)
    ]
    replayed = posts[0] | {
        "id": "3",
        "created_at": timestamp_at(hours=5),
        "hashtags": ["run", "RUN"],
    }
    newer_version = replayed | {"created_at": timestamp_at(hours=5, microseconds=1)}
    return [
        *posts,
        *posts[:20],
        *many_tag_posts,
        *chained_posts,
        *[replayed] * 160,
        newer_version,
        {},
    ]


def _generate_scores(rng: random.Random, posts: list[dict]) -> list[dict]:
    scores = [
        post
        | {"text": post.get("content_txt") or "", "prob_pos": rng.choice(PROBABILITIES)}
        for post in [*rng.choices(posts, k=300), {"id": "gone"}]
    ]
    return scores + scores[:15]


def _generate_raw_timestamp(rng: random.Random, timestamp: datetime) -> object:
    utc = timestamp.isoformat()
    with_offset = (
        (timestamp + timedelta(hours=2)).isoformat().replace("+00:00", "+02:00")
    )
    valid_timestamps = [
        utc,
        utc.replace("+00:00", "Z"),
        utc.removesuffix("+00:00"),
        with_offset,
    ]
    return rng.choice(
        [
            *valid_timestamps * 5,
            utc[:10],
            None,
            1741000000,
            rng.choice(INVALID_TIMESTAMPS),
        ]
    )


def _drop_random_fields(rng: random.Random, fields: dict) -> dict:
    return {name: value for name, value in fields.items() if rng.random() > 0.06}


def _count(rng: random.Random) -> object:
    return rng.choice([None, "3", 1.0, 1.5, 2**31, True, [1], *[0, 4, -(2**31)] * 25])


def _generate_deliveries(rng: random.Random) -> list[dict]:
    def generate_status(index: int) -> str:
        tags = [{"name": tag} for tag in rng.choices(TAGS, k=rng.randrange(3))]
        account = _drop_random_fields(
            rng, {"id": rng.choice(["5", 6]), "acct": rng.choice(USERS)}
        )
        fields = {
            "id": rng.choice([None, index, *[str(index // 2)] * 5]),
            "created_at": _generate_raw_timestamp(
                rng, timestamp_at(minutes=index, microseconds=index % 3)
            ),
            "language": rng.choice([5, *LANGUAGES]),
            "content": rng.choice([None, 12, *HTML_BODIES]),
            "favourites_count": _count(rng),
            "reblogs_count": _count(rng),
            "account": rng.choice([None, "ann", [], *[account] * 40]),
            "tags": rng.choice([None, {}, ["ai"], [None], [{}], [[]], *[tags] * 40]),
        }
        return json.dumps(_drop_random_fields(rng, fields), ensure_ascii=index % 2 == 0)

    payloads = [
        *map(generate_status, range(300)),
        *NON_OBJECT_PAYLOADS,
        *EDGE_CASE_JSON_OBJECTS,
    ]
    return [
        {
            "delivery_id": 3 * n,
            "received_at": timestamp_at(minutes=n, microseconds=7),
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    def generate_message(index: int, arrival_time: datetime) -> dict:
        delay = rng.choice(
            [0, 0, 30, 60, 60, 599, 600, 601, 1800, 5400, 200_000, -7200]
        )
        tags = rng.choices(
            [*TAGS, "fresh", "Fresh", *"abcdefghijkl"], k=rng.randrange(5)
        )
        fields = {
            "id": rng.choice(
                [None, 140, *["3"] * 4, *[str(rng.randrange(120, 260))] * 8]
            ),
            "created_at": _generate_raw_timestamp(
                rng, arrival_time - timedelta(seconds=delay)
            ),
            "username": rng.choice([*USERS, f"rare{index % 4}"]),
            "user_id": rng.choice(["1", 2, True, {"b": [1], "a": None}]),
            "language": rng.choice(LANGUAGES),
            "content_html": rng.choice(HTML_BODIES[:3]),
            "content": rng.choice(TEXTS),
            "hashtags": rng.choice([None, "data", {"a": 1}, [7, "ai"], *[tags] * 25]),
            "favourites": _count(rng),
            "reblogs": _count(rng),
        }
        return _drop_random_fields(rng, fields)

    edge_cases = [
        text if text is None else text.encode()
        for text in [*NON_OBJECT_PAYLOADS, *EDGE_CASE_JSON_OBJECTS]
    ]
    edge_cases.append(b'{"id": "\xff"}')
    records = []
    for index in range(360):
        arrival_time = timestamp_at(days=2, minutes=index // 2 * 2)
        value = (
            edge_cases.pop()
            if index % 20 == 5 and edge_cases
            else generate_message(index, arrival_time)
        )
        records.append(create_topic_record(index * index - 50, value, arrival_time))
    rng.shuffle(records)
    return records


def _generate_examples(rng: random.Random) -> list[dict]:
    examples = [
        {
            "ids": rng.choice([None, *[rng.randrange(60)] * 5]),
            "target": rng.choice([None, -1, 2, 0, 0, 0, 4, 4, 4]),
            "text": rng.choice(TEXTS[:8] + TEXTS[-1:]),
        }
        for _ in range(120)
    ]
    return [*examples, *[{"ids": 1, "target": 4, "text": "good day"}] * 60]


def _generate_holdout(rng: random.Random) -> list[dict]:
    rows = [
        {
            "ids": rng.randrange(50),
            "model_name": model,
            "target": rng.choice([None, 2, 0, 0, 0, 4, 4, 4]),
            "prob_pos": rng.choice([*PROBABILITIES, *[rng.randrange(101) / 100] * 8]),
        }
        for model in ["a", "a", "a", "b"] * 80
    ]
    single_class_row = {"model_name": "positives only", "target": 4, "prob_pos": 0.5}
    return [
        *rows,
        single_class_row,
        {"model_name": "unusable", "target": 2, "prob_pos": 0.5},
    ]


CSV_LINES = [
    '"0","1","Mon","unsorted","ann","plain"',
    '"0","1","Mon","unsorted","ann","plain"',
    '"4","2","Mon","unsorted","bo","a ""quoted"" word, and a comma"',
    '"4","3","Mon","unsorted","bo","ends in a backslash \\"',
    '"4","4","Mon","unsorted","bo",""""',
    '"4","5","Mon","unsorted","bo","""both"""',
    '"2","6","Mon","unsorted","  ","  padded  "',
    "4,7,Mon,unsorted, cy , unquoted ",
    '"","","","","",""',
    ",,,,,",
    '"-1","9223372036854775807","Mon","#topic","null","NaN"',
    '"0","8","Mon","unsorted","dee",""',
    "",
    "target,ids,date,flag,user,text",
    '"pos","9","Mon","unsorted","ann","bad target"',
    '"4.0","9","Mon","unsorted","ann","fractional target"',
    '" 4","9","Mon","unsorted","ann","padded target"',
    '"2147483648","9","Mon","unsorted","ann","huge target"',
    '"4","n/a","Mon","unsorted","ann","bad id"',
    '"4","9223372036854775808","Mon","unsorted","ann","huge id"',
    '"4","10","Mon","unsorted","five fields"',
    '"4","11","Mon","unsorted","ann","seven","fields"',
    '"4","12","Mon","unsorted","ann","empty seventh",',
    '"4","13","Mon May',
]

PROFILES = [
    {"profile_id": 1, "keywords": None, "langs": None},
    {"profile_id": 2, "keywords": " , ,", "langs": "EN"},
    {
        "profile_id": 3,
        "keywords": f" Data ,CLOUD,,data{NO_BREAK_SPACE}",
        "langs": " en , en,und",
    },
    {"profile_id": 4, "keywords": "100%,a_b,3.5,:(", "langs": ""},
    {"profile_id": 5, "keywords": "ÉTÉ,good day,猫", "langs": "fr,ja"},
    {"profile_id": 6, "keywords": "d_ta,c.oud,%x", "langs": None},
    {"profile_id": 7, "keywords": "run", "langs": "tlh"},
]
