from pyspark.sql import functions as F

from tessera.functions.xmldoc import parse_paper
from tessera.plans.papers import author_pieces, authors_column, count_authors, parse_corpus

# The papers below are made up for the test.
PAPER = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE article PUBLIC "-//TEST//DTD Article//EN" "absent.dtd">
<article><front><article-meta>
<article-id pub-id-type="doi">10.1/x.1</article-id><article-id pub-id-type="other">42</article-id>
<contrib-group>
<contrib contrib-type="author"><name><surname>Vorstad, Jr.</surname><given-names>Kara</given-names></name></contrib>
<contrib contrib-type="editor"><name><surname>Ul<sc>amu</sc></surname><given-names>
   Elra
</given-names></name></contrib>
<contrib><collab>Group &amp; Co</collab></contrib>
<contrib contrib-type="author"><name><surname>Solo</surname></name></contrib>
</contrib-group></article-meta></front>
<back><ref-list><ref><person-group><name><surname>Ignored</surname></name></person-group></ref></ref-list></back>
<sub-article><front-stub><contrib-group><contrib contrib-type="author"><name><surname>Vorstad, Jr.</surname>
<given-names>Kara</given-names></name></contrib></contrib-group></front-stub></sub-article>
</article>"""


def test_parse_paper_fields():
    got = parse_paper(PAPER)
    assert got["ok"] and got["error"] is None
    assert got["article_id"] == "10.1/x.142"
    names = [c["name"] for c in got["contribs"]]
    assert names == ["Kara Vorstad, Jr.", "\n   Elra\n Ulamu", " ", " Solo", "Kara Vorstad, Jr."]
    assert [c["contrib_type"] for c in got["contribs"]] == ["author", "editor", None, "author", "author"]
    assert [c["position"] for c in got["contribs"]] == [0, 1, 2, 3, 4]


def test_parse_failures_are_reported():
    bad_entity = "<article><article-id>1</article-id><p>caf&eacute;</p></article>"
    truncated = PAPER[:300]
    for doc in (bad_entity, truncated, ""):
        got = parse_paper(doc)
        assert got["ok"] is False and got["error"] and got["contribs"] is None
    none = parse_paper("<article><front/></article>")
    assert none["ok"] and none["article_id"] == "" and none["contribs"] == []


def test_author_counting_rules(spark):
    papers = spark.createDataFrame(
        [("p1", PAPER), ("p2", "<article><front/></article>"), ("p3", "<broken")], "path string, content string")
    parsed = parse_corpus(papers)
    authors = parsed.select("path", authors_column(F.col("contribs")).alias("authors"))
    by_path = {r["path"]: r["authors"] for r in authors.collect()}
    assert by_path["p2"] is None and by_path["p3"] is None
    counts = {r["author"]: r["count"] for r in count_authors(authors).collect()}
    assert counts == {"Kara Vorstad": 2, "Jr.": 2, "Elra\n Ulamu": 1, "": 1, "Solo": 1}
    assert sum(counts.values()) == author_pieces(authors).count()


def test_property_generated_papers_parse_back():
    from xml.sax.saxutils import escape

    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Papers generated for the test from known parts.
    word = st.text(alphabet="abcé &<>'\"-. \n", min_size=0, max_size=6)
    contrib = st.tuples(st.one_of(st.none(), word), st.one_of(st.none(), word), st.booleans(),
                        st.sampled_from([None, "author", "editor"]))

    def render(given_name, surname, markup, role):
        attr = f' contrib-type="{role}"' if role else ""
        parts = []
        if surname is not None:
            body = f"<sc>{escape(surname)}</sc>" if markup else escape(surname)
            parts.append(f"<surname>{body}</surname>")
        if given_name is not None:
            parts.append(f"<given-names>{escape(given_name)}</given-names>")
        name = f"<name>{''.join(parts)}</name>" if parts else "<collab>Group</collab>"
        return f"<contrib{attr}>{name}</contrib>"

    @settings(max_examples=40, deadline=None)
    @given(ids=st.lists(word, max_size=3), contribs=st.lists(contrib, max_size=6), nested=st.booleans())
    def check(ids, contribs, nested):
        id_xml = "".join(f"<article-id>{escape(i)}</article-id>" for i in ids)
        items = [render(*c) for c in contribs]
        inner = items[-1:] if nested and items else []
        outer = items[:-1] if nested and items else items
        sub = f"<sub-article><contrib-group>{''.join(inner)}</contrib-group></sub-article>" if inner else ""
        doc = f"<article><front>{id_xml}<contrib-group>{''.join(outer)}</contrib-group></front>{sub}</article>"
        got = parse_paper(doc)
        assert got["ok"], got["error"]
        assert got["article_id"] == "".join(ids)
        want = [(g or "") + " " + (s or "") for g, s, _, _ in contribs]
        assert [c["name"] for c in got["contribs"]] == want
        assert [c["contrib_type"] for c in got["contribs"]] == [r for _, _, _, r in contribs]

    check()
