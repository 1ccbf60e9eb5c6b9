"""A synthetic shop page, its classification rules, and its hand-computed expected report."""

from datetime import datetime

from pagepivot.settings import CrawlSettings, ReportSettings
from tests.support import SHOP_URL

HTML = """<html><body>
<div><a href="/login">Login</a></div>
<div><nav><ul><li>
  <a href="/books">Books</a><a href="/mags">Mags</a>
  <ul><li><a href="/art?x=1">Art</a></li><li><span>Art</span></li></ul>
</li></ul></nav></div>
<div>
  <div><ul><li><h3>Life</h3></li><li><div>Tea</div></li><li><div>Pets</div></li></ul></div>
  <div><ul><li><a href="/tea?loc=1"><img alt="Tea" src="t.png"></a></li></ul></div>
  <div><ul><li><a href="/pets"><img alt="Pets" src="p.png"></a></li></ul></div>
</div>
<div><a href="/sale">Ready? Go</a><a href="javascript:void(0)">More</a></div>
<div><p>New</p></div>
<!-- <div><p>hidden</p></div> -->
<footer>end</footer>
</body></html>"""

RULE_FILE = """,div[2]/nav/ul/li/,menu_1
div,,Ignore
div[3]/div,,tabs_link
div[3]/div[2],,tabs_link_1
div[3]/div[3],,tabs_link_2
div[4],,banner
"""

CRAWL_SETTINGS = CrawlSettings(min_rows=10)
REPORT_SETTINGS = ReportSettings(menu_class="menu", link_marker="link")

REPORT = [
    ("Life_1", "div[3]/div/ul", 1, "https://shop.example/tea||", "Tea||"),
    ("Life_2", "div[3]/div/ul", 1, "https://shop.example/pets||", "Pets||"),
    ("banner", "", 1, "https://shop.example/sale||", "Ready||"),
    ("banner", "", 2, "", "More||"),
    ("menu", "Books_Mags", 1, "https://shop.example/books||", "Books||"),
    ("menu", "Books_Mags", 2, "https://shop.example/mags||", "Mags||"),
    ("menu", "Books_Mags", 3, "https://shop.example/art?x=1||", "Art||"),
]


def make_capture(capture_id=1, html=HTML, hour=0, minute=5, url=SHOP_URL):
    timestamp = datetime(2024, 1, 1, hour, minute)
    timestamp_fields = {"captured_at": timestamp, "stored_at": timestamp}
    return {"capture_id": capture_id, "url": url, "html": html} | timestamp_fields
