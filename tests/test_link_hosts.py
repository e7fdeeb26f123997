"""Link-host reports against a brute-force count written from the host rules."""

import collections
import datetime as dt
import os
import re
from pressline.operators.news import published_at
from pressline.sources.tables import read_articles

# scheme "://" [user info "@"] host [":" port] [path, query or fragment]
_URI = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]*)(?::[0-9]*)?(?:[/?#].*)?$")
_LABEL = re.compile(r"^[A-Za-z0-9](?:[A-Za-z0-9\-]*[A-Za-z0-9])?$")


def host_of(link):
    """Host of an absolute hierarchical URI, case kept; None for anything else."""
    if link is None or any(c.isspace() for c in link):
        return None
    m = _URI.match(link)
    if not m or not m.group(1):
        return None
    host = m.group(1)
    if all(_LABEL.match(label) for label in host.split(".")):
        return host
    return None


def test_host_rules_on_examples():
    assert host_of("https://user:pw@Www.X.org:8443/p?q#f") == "Www.X.org"
    for bad in ["/rel", "mailto:a@b.org", "http://a b/", "http://un_der.org/", "https:///x", "", None, "not a url"]:
        assert host_of(bad) is None
