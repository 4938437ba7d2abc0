"""Verdicts on names of sites that the examples do not hold."""

from __future__ import annotations

from epipanel.llm.url_filters import best_split, url_verdicts

# Made-up names, written without a look at any table of pages.
UNWANTED = """gamblinglottery hotsinglesnearyou megaslotsbonus pokerwinners cheapviagraonline sexycamshow paydaycashnow fakerolexoutlet
freekeygenhub torrentpirates instantloanmoney buybacklinkstraffic adservertracker claimyourprize ketomiracledetox bitcoindoubler nakedadultvideo
bingobetting onlinepharmacypills luxuryreplicabags""".split()
WANTED = """cheapflights freecodecamp dailyweather cityhospital universitylibrary gardenrecipes footballnews museumofart travelguide opensourceproject
localgovernment sciencejournal familyhealthcare musicfestival bookreviews dogtraining schoolofdesign climateresearch communityforum cyclingclub""".split()
TEXT = """the of and a to in is you that it he was for on are with as his they be at one have this from or had by but some what there we can out
other were all your when up use word how said each she which do their time if will way about many then them would write like so these her long make
thing see him two has look more day could go come did my no most who over know than call first people may down side been now find any new work part
take get place made where after back little only round man year came show every good me give our under name very through just form much great think
say help low line before turn cause same mean differ move right boy old too does tell set three want air well also play small end put home read hand
port large spell add even land here must big high such follow act why ask men change went light kind off need house picture try us again animal point
video online bonus winners training reviews festival local mega buy hub your claim bitcoin near"""


def test_unseen_names_are_judged_well(spark):
    pages = spark.createDataFrame([(f"https://{n}.example/",) for n in UNWANTED + WANTED], "url string")
    texts = spark.createDataFrame([(TEXT,)] * 50, "text string")
    found = {r.host.split(".")[0]: r.verdict for r in url_verdicts(pages, texts).collect()}
    wrong = [n for n in UNWANTED if found[n] != "block"] + [n for n in WANTED if found[n] != "allow"]
    assert len(wrong) <= 4, wrong


def test_words_of_any_length_are_known():
    long = "donaudampfschifffahrtsgesellschaft"
    assert best_split(f"the{long}x", {(0, 3): 50, (3, len(long)): 5}, 1000) == ["the", long, "x"]
    assert best_split("qqq" * 50_000, {}, 1000) == ["qqq" * 50_000]
