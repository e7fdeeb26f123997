"""Six small hand-made articles with known report values, plus odd records."""

from pressline.schemas import ARTICLE_SCHEMA

LEXICON = [("good", 0.5), ("bad", -0.5), ("best", 1.0), ("stupid", -0.75)]


def _ent(pairs):
    return [{"name": n, "sentiment": s} for n, s in pairs]


def _social(gplus, pinterest, vk, linkedin, facebook, stumbledupon):
    return {
        "facebook": {"comments": None, "likes": None, "shares": facebook},
        "gplus": {"shares": gplus},
        "linkedin": {"shares": linkedin},
        "pinterest": {"shares": pinterest},
        "stumbledupon": {"shares": stumbledupon},
        "vk": {"shares": vk},
    }


def article(uuid, site, url, author, persons, locations, orgs, links, shares, text, published=None, crawled=None,
            performance=1):
    return {
        "author": author,
        "crawled": crawled,
        "entities": {"locations": _ent(locations), "organizations": _ent(orgs), "persons": _ent(persons)},
        "external_links": links,
        "highlightText": "",
        "highlightTitle": "",
        "language": "english",
        "locations": [],
        "ord_in_thread": 0,
        "organizations": [],
        "persons": [],
        "published": published,
        "text": text,
        "thread": {
            "country": None, "domain_rank": None, "main_image": None, "participants_count": None,
            "performance_score": performance, "published": None, "replies_count": None, "section_title": None,
            "site": site, "site_full": None, "site_section": None, "site_type": None,
            "social": _social(*shares), "spam_score": None, "title": None, "title_full": None, "url": url,
            "uuid": None,
        },
        "title": f"title {uuid}",
        "url": url,
        "uuid": uuid,
    }


GOLDEN = [
    article("1", "n.com", "n/1", "ann", [("ann lee", "positive"), ("lee", "negative"), ("bo lee", "neutral")],
            [("rome", "positive")], [], ["http://x.org/a", "http://x.org/b"], (1, 0, 0, 2, 7, 0), "good good bad"),
    article("2", "n.com", "n/1", "ann", [("ann lee", "positive")], [], [], [], (0, 0, 0, 0, 5, 0), "not good"),
    article("3", "n.com", "n/2", "", [("lee", "negative"), ("cher", "neutral")], [], [("acme", "negative")],
            ["https://WWW.x.org/", "/rel"], (0, 0, 0, 0, 40, 0), "very bad"),
    article("4", "m.com", "m/1", None, [("jo van dam", "neutral"), ("dam", "positive")], [], [], ["http://a b/"],
            (3, 0, None, 0, 0, 0), ""),
    article("5", "m.com", "m/2", "Ann", [], [], [], None, (0, 0, 0, 0, 2, 0), "plain words"),
    article("6", None, "z/1", "ann", [], [], [], [], (0, 0, 0, 0, 1, 0), "good"),
]


def golden_df(spark):
    return spark.createDataFrame(GOLDEN, ARTICLE_SCHEMA)


def lexicon_df(spark):
    return spark.createDataFrame(LEXICON, "word string, polarity double")
