"""A small test dataset that covers as many edge cases as possible.

All books, names and files are synthetic, and the malformed ones are intentional.
"""

import math
import random
from itertools import combinations, product
from xml.sax.saxutils import escape

from tests.support.tables import timestamp_at_day, make_vector_row

MAX_BOOK_ID = 2**63 - 1
BOOK_IDS = [0, -5, -13, 10**18 - 1, MAX_BOOK_ID, *range(1, 56)]
SUBJECTS = [
    "Tales",
    "Sea Tales",
    "Tales ",
    'War, "The Long"',
    "Verse (old)",
    "",
    "#1 back\\slash",
    "two\r\nlines",
    "ﬁne",
    "\U0001d504rt",
]
MARKERS = [
    ("start", "*** OPENS"),
    ("start", " [Keyed (by"),
    ("start", "See the sheet."),
    ("end", "See the sheet."),
    ("end", "*** OPENS NO MORE"),
    ("end", "Voilà l'end\\E "),
    ("legal_start", "{{TERMS"),
    ("legal_end", "NO FEE"),
    ("unknown", "line"),
]


def make_rdf_document(*nodes: str, prolog: str = "") -> str:
    """Build an RDF/XML catalog document containing the given nodes."""
    return (
        f'{prolog}<rdf:RDF xml:base="http://books.example/" xmlns:rdf="http://ns.example/rdf#" '
        f'xmlns:dcterms="http://ns.example/terms/" xmlns:lib="http://ns.example/library/">{"".join(nodes)}</rdf:RDF>'
    )


def ebook(
    book: object, *properties: str, titles=("A title",), dates=("2001-02-03",), **nested
) -> str:
    """Build an ebook node; ``nested`` supplies the ``language`` and ``subject`` values."""
    literals = [
        f"<dcterms:title>{_escape_xml(title)}</dcterms:title>" for title in titles
    ]
    literals += [f"<dcterms:issued>{date}</dcterms:issued>" for date in dates]
    blank_nodes = [
        make_blank_node_property(f"dcterms:{name}", value)
        for name, values in nested.items()
        for value in values
    ]
    return f'<lib:ebook rdf:about="ebooks/{book}">{"".join([*literals, *blank_nodes, *properties])}</lib:ebook>'


def make_blank_node_property(prop: str, value: str, node_id: str = "") -> str:
    """Build an RDF property whose object is a blank node holding ``value``."""
    node_id_attr = f' rdf:nodeID="{node_id}"' if node_id else ""
    return f"<{prop}><rdf:Description{node_id_attr}><rdf:value>{_escape_xml(value)}</rdf:value></rdf:Description></{prop}>"


def agent(role: str, number: int, name: str | None = None) -> str:
    """Build a property with an inline agent node, or a resource reference if ``name`` is None."""
    if name is None:
        return f'<{role} rdf:resource="agents/{number}"/>'
    return f'<{role}><lib:agent rdf:about="agents/{number}"><lib:name>{name}</lib:name></lib:agent></{role}>'


def mirror_path(book: int, ending: str = ".txt") -> str:
    """Return a book's file path relative to the mirror root."""
    return f"{'/'.join(str(book)[:-1]) or '0'}/{book}/{book}{ending}"


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every table, keyed by table name."""
    texts = _make_text_rows(random.Random(1))
    return {
        "rdf_files": _make_rdf_files(),
        "catalog_rows": _make_catalog_rows(random.Random(2)),
        "subject_codes": [
            ("XA", "Tales"),
            ("XB", "Tales"),
            ("XC", "Verse -- Old "),
            ("Tales ", "XA"),
            ("XD", ""),
        ],
        "mirror_files": _make_mirror_files(),
        "boilerplate_markers": MARKERS,
        "book_texts": texts,
        "stop_words": [
            (line,)
            for line in (
                "the",
                "the",
                " and\t",
                "\vfrom",
                "",
                "Some",
                "two words",
                "because",
            )
        ],
        "book_labels": _make_label_rows(random.Random(3)),
        "text_listing": _make_listing_rows(),
        "word_vectors": _make_vector_rows(random.Random(4)),
        "stored_similarities": _make_similarity_rows(random.Random(5)),
        "vote_lines": list(enumerate(_make_vote_lines(), start=-1)),
        "documents": [
            (book, text, (None, "", "en", "fr")[book % 4]) for book, text, _ in texts
        ],
    }


def _escape_xml(text: str) -> str:
    return escape(text, {"\r": "&#13;"})


def _make_text_rows(rng: random.Random) -> list[tuple]:
    vocabulary = [
        "".join(parts)
        for parts in product("bdfgl", "aeiou", "mnprt", ("", "s", "ing", "ational"))
    ]
    vocabulary += ["the", "and", "from", "some", "two", "words", "because"] * 3

    def make_text(n_words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n_words))

    duplicate_text = make_text(200)
    edge_cases = [
        None,
        "",
        "12 a_b — ил",
        "the and from",
        "lonely lonely lonely",
        "Don't _bam_ bam1 1bam bamé ébam bam\u0301s BAM\r\nBam-bams \u212aelp kelp KELP \U0001d504bam bam٣ bam²",
        " ".join("".join(letters) for letters in product("abcdefghijkl", repeat=3)),
    ]
    texts = (
        [make_text(rng.randint(5, 400)) for _ in range(40)]
        + edge_cases
        + [duplicate_text] * 12
        + [duplicate_text.upper()]
    )
    return [
        (book, text, timestamp_at_day(rng.choice([-200, -1e-6, 0, 90])))
        for book, text in zip(BOOK_IDS, texts, strict=True)
    ]


def _make_label_rows(rng: random.Random) -> list[tuple]:
    books = [book for book in BOOK_IDS if book % 7 != 3] + [900, 901]
    weights = range(len(SUBJECTS), 0, -1)
    return [
        (book, subject)
        for book in books
        for subject in rng.choices(SUBJECTS, weights, k=rng.randint(1, 4))
    ]


def _make_listing_rows() -> list[tuple]:
    lines = [f"{book}.txt" for book in BOOK_IDS if book not in (4, 6, 8, 9, 11)] + [
        "2.txt",
        "900.txt",
        "777.txt",
    ]
    lines += [
        "\t4.txt \r",
        "",
        "  ",
        "06.txt",
        "+8.txt",
        "9.TXT",
        "11.txt\xa0",
        "-0.txt",
        "x/9.txt",
        "9" * 20 + ".txt",
    ]
    return [(line,) for line in lines]


def _make_vector_rows(rng: random.Random) -> list[tuple]:
    def make_word_counts(n_words: int) -> dict[int, int]:
        return {
            word: rng.choice([1, 1, 2, 9])
            for word in rng.sample([*range(70), 412, 49_999], n_words)
        }

    duplicate_vector = make_word_counts(12)
    edge_cases = [
        {},
        {},
        {13_825: 1},
        {34_992: 70_000, 5: 3},
        {0: 2**30 + 1, 1: 1},
        {w: 3 * n for w, n in duplicate_vector.items()},
    ]
    vectors = (
        [make_word_counts(rng.randint(1, 25)) for _ in range(40)]
        + edge_cases
        + [duplicate_vector] * 12
    )
    return [make_vector_row(book, vector) for book, vector in zip(BOOK_IDS, vectors)]


def _make_similarity_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for run in range(14):
        for pair in combinations([1, *rng.sample(BOOK_IDS[:50], 11)], 2):
            rows.append(
                (
                    *pair,
                    round(rng.random(), rng.choice([1, 6])),
                    timestamp_at_day(run // 2),
                )
            )
    edge_cases = [None, math.nan, math.inf, -math.inf, -0.25, -0.0, 0.0, 7.5]
    rows += [
        (52 + i % 2, i, sim, timestamp_at_day(30)) for i, sim in enumerate(edge_cases)
    ]
    return (
        rows
        + rows[:9]
        + [
            (*rows[0][:2], None, timestamp_at_day(99)),
            (800, 801, 0.5, timestamp_at_day(0)),
            (802, 802, 1.0, timestamp_at_day(0)),
        ]
    )


def _make_catalog_rows(rng: random.Random) -> list[tuple]:
    def make_row(
        book, subject, title="Plain", published="2001-02-03", language="en", author=None
    ) -> tuple:
        return (
            f"http://books.example/ebooks/{book}",
            title,
            published,
            language,
            author,
            subject,
        )

    rows = [
        make_row(book, subject)
        for book in BOOK_IDS
        for subject in rng.sample(["XA", "XB", "XC", *SUBJECTS[1:4]], 3)
    ]
    rows += [
        make_row(book, SUBJECTS[7], language=rng.choice(["en", "EN", "en-GB", None]))
        for book in range(100, 150)
    ]
    rows += [
        make_row(1000 + i % 90, f"Rare {i} -- Rarer {i}", language="fr")
        for i in range(450)
    ]
    headings = [
        None,
        "",
        " -- A",
        "A -- ",
        "A--B",
        "A  --\tB--C",
        "A -- -- B",
        "A\xa0-- B",
        "xa",
        "XA -- XB",
        "XD",
    ]
    rows += [
        make_row(20, heading, author=rng.choice(["Ann", "ann", "", None]))
        for heading in headings
    ]
    dates = [
        "None",
        "1998",
        "2004-02-30",
        "2004-2-3",
        " 2004-02-03",
        "2004-02-29",
        "1582-10-10",
        "0001-01-01",
        "",
    ]
    titles = ["A\r\nB\nC", "A: B: C", "A\rB", 'A "quoted", \\ one ', "", "Ab"]
    rows += [
        make_row(21 + i % 7, "XA", *title_and_date)
        for i, title_and_date in enumerate(product(titles, dates))
        if i % 5
    ]
    rows += [make_row(book, "XA") for book in ("007", "12a", "", "5/", "5\n", "٣")]
    return rows + rows[:7] + [("31", "Bare id", "1999-12-31", "en", "Bo", "XA")]


def _make_rdf_files() -> list[tuple]:
    creator = "dcterms:creator"
    editor = "lib:editor"
    english_fields = {"language": ["en"], "subject": ["XA"]}
    first_ebook = ebook(
        1,
        agent(creator, 1, "Ann &amp; Bo"),
        agent(creator, 2),
        language=["en", "fr"],
        subject=["XA", "XB"],
    )
    shared_node_props = [
        make_blank_node_property("lib:bookshelf", "Top", "N1"),
        make_blank_node_property("dcterms:subject", "Sea -- Tales", "N1"),
    ]
    title_with_markup = (
        "<dcterms:title><![CDATA[a<b]]> &me;<!-- unseen --> é</dcterms:title>"
    )
    contents = [
        make_rdf_document(first_ebook),
        make_rdf_document(first_ebook),
        make_rdf_document(ebook(1, titles=["Revised"], dates=[], subject=[" spaced "])),
        make_rdf_document(
            ebook(
                2,
                agent(editor, 2, "Cy"),
                agent(creator, 9),
                *shared_node_props,
                language=["en"],
            )
        ),
        make_rdf_document(
            ebook(
                3,
                agent(creator, 2, "Cy, Jr."),
                titles=['"A",\r\n\\B\n', "", "C\rD"],
                **english_fields,
            )
        ),
        make_rdf_document(ebook(4, agent(creator, 1), titles=[], **english_fields)),
        make_rdf_document(
            ebook(5, dates=[], **english_fields),
            ebook(6),
            ebook(6, titles=["Twice"], language=[""]),
        ),
        make_rdf_document(ebook(5, titles=[], dates=["None"])),
        make_rdf_document(
            ebook(7, title_with_markup, titles=[], **english_fields),
            prolog='<?xml version="1.0" encoding="ISO-8859-1"?><!DOCTYPE rdf:RDF [<!ENTITY me "myself">]>',
        ),
        make_rdf_document(ebook(12, **english_fields)).replace("dcterms", "dc"),
        make_rdf_document(
            ebook(0, **english_fields),
            ebook("x9", **english_fields),
            ebook(30, **english_fields),
        ),
        make_rdf_document(
            '<lib:agent rdf:about="http://books.example/agents/1"><lib:name>Ann</lib:name></lib:agent>'
        ),
        make_rdf_document(),
        make_rdf_document(ebook(8))[:-4],
        make_rdf_document(ebook(8, "<dcterms:title>a & b</dcterms:title>")),
        "",
        None,
    ]
    files = [
        (f"drop-{i}/bk.rdf", content, timestamp_at_day(-(i // 2)))
        for i, content in enumerate(contents)
    ]
    return files + [
        ("drop-1/bk.rdf.bak", make_rdf_document(ebook(99)), timestamp_at_day(5))
    ]


def _make_mirror_files() -> list[tuple]:
    def make_body(n_lines: int) -> list[str]:
        return [f"line {i}" if i % 9 else "" for i in range(n_lines)]

    files = {
        mirror_path(1): [
            "head",
            "*** OPENS",
            *make_body(99),
            "Voilà l'end\\E here",
            "foot",
        ],
        mirror_path(1, "-8.txt"): ["second choice"],
        mirror_path(2, "-8.txt"): [
            *make_body(99),
            "Voilà l'end\\E too early",
            "Voilà l'end\\E now",
            "foot",
        ],
        mirror_path(2, "-0.txt"): ["third choice"],
        mirror_path(3): [
            *make_body(600),
            "See the sheet.",
            "last",
            "See the sheet.",
            "foot",
        ],
        mirror_path(4): [
            *make_body(601),
            "*** OPENS too late",
            "*** OPENS NO MORE",
            "foot",
        ],
        mirror_path(5, "-0.txt"): [
            "a",
            "{{TERMS",
            "b",
            " [Keyed (by me",
            "c",
            "NO FEE",
            "d",
            "NO FEE",
            "{{TERMS",
            "e",
        ],
        mirror_path(7): [
            "\ufeff*** OPENS",
            "a\rb\nc\vd\fe\x1cf\x1dg\x1eh\x85i\u2028j\u2029k\x1fl\n\r",
            "",
        ],
        mirror_path(12): [],
        mirror_path(13): ["", ""],
        mirror_path(14): ["gone", "*** OPENS"],
        mirror_path(777): ["not yet stored"],
        mirror_path(10**18 - 1): ["largest id"],
    }
    invalid_paths = [
        mirror_path(0),
        mirror_path(MAX_BOOK_ID),
        "1/16/15.txt",
        "15/15.txt",
        "0/1/015/015.txt",
        "README",
    ]
    files |= dict.fromkeys(
        [*invalid_paths, "x/" + mirror_path(15), mirror_path(15, "-5.txt")], ["stray"]
    )
    rows = [
        (path, "\r\n".join(lines), timestamp_at_day(90 * (i % 3 - 1)))
        for i, (path, lines) in enumerate(files.items())
    ]
    return rows + [
        (mirror_path(2), None, timestamp_at_day(200)),
        (mirror_path(17), None, timestamp_at_day(200)),
    ]


def _make_vote_lines() -> list[str]:
    valid = [
        f"({book},List((Tales,0.{book}), (Sea,6.1E-4), (Verse (old),2), (Tales,1E1)))"
        for book in range(12)
    ]
    valid += [
        '(007,List(("War, ""The Long""",0.5), ("",0.25), (",0.1), (a,b,0.2), (tales,0.3), (T.les,0.3)))'
    ]
    scores = ["NaN", "-1", ".5", "1.", "1e3", "1E100", "", "1 "]
    malformed = [
        "",
        "(1,List())",
        "(1,List((Tales,0.5))",
        "(1,List((,0.5)))",
        "(-1,List((A,1)))",
        "(1,List((A,1)))\n",
    ]
    return (
        valid
        + valid[:2]
        + malformed
        + [f"(1,List((Tales,0.5), (Sea,{score})))" for score in scores]
    )
