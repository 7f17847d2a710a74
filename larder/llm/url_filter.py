"""Judging web addresses by host rules and a weighted vocabulary.

A rule names a host, covering its subdomains, and the start of a path; the
longest rule that fits decides.  Addresses without a rule are searched for
unwanted terms with one Aho-Corasick pass over the whole address, its query and
fragment included.  A term counts only between characters other than ASCII letters and digits.  One strict term,
or ``SOFT_NEEDED`` different soft ones of the same topic, block the address.

Addresses without ``://`` have an empty host and path and fit no rule, but are
searched like others.  NULL addresses are allowed.  Repeated rows are judged alike.  Columns of the input
named like a result column are replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.sources.tables import read_table

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))
# By topic: terms that block an address alone, and those that also have harmless uses.
TOPICS = {
    "sex": ("""anal bdsm blowjob boobs bukkake camgirl camgirls camsex creampie cumshot deepthroat dildo
               ecchi erotic erotica erotik erotico erotique femdom fetish fuck fucking futanari gangbang
               handjob hentai hookers horny incest masturbation milf milfs nsfw nude
               nudes nudity nudist orgasm orgy porn porno pornos pornography pornstar pornstars pussy rule34 sex sexcam
               sexcams sexchat sexe sexkontakte sexo sexshop sexting sextoy sextoys sexvideo sexvideos sexy shemale slut
               sluts striptease swingers threesome upskirt voyeur webcamsex whore xxx xxxx""",
            """adult adults amateur ass babe babes busty cam cams dating dick escort escorts flirt girls hardcore hookup hot
               kinky lingerie naked naughty singles stripper strippers teen teens tits uncensored webcam wives"""),
    "gambling": ("""baccarat betting blackjack bookie bookies bookmaker bookmakers casino casinos gamble gambling
                    gluecksspiel jackpots pokies roulette slotmachine slotmachines sportsbook sportwetten sportsbetting
                    togel apuestas tragaperras""",
                 "bet bets bingo bonus deposit dice free jackpot lottery lotto odds poker slot slots spins wager win winner"),
    "drugs": ("""cialis kamagra levitra oxycontin phentermine sildenafil tadalafil tramadol viagra xanax""",
              "cannabis cheap erection kush penis pill pills potency steroids valium weed weightloss"),
    "money": ("""cashadvance getrichquick payday paydayloan paydayloans""",
              "borrow cash crypto earn fast forex guaranteed instant lender loan loans quick rich signals"),
    "piracy": ("""crackz keygen keygens nulled serialz warez""",
               "crack cracked hack hacked mp3 serial torrent torrents unlocked"),
    "counterfeits": ("fakewatches",
                     "fake handbags jerseys louis outlet replica replicas rolex vuitton watches"),
    "advertising": ("""adserver clickbait popunder popunders""",
                    "ads affiliate backlinks banner clicks popup promo spam"),
}
SOFT_NEEDED = 2

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_address(url: str | None) -> tuple[str, str]:
    """Host, its ASCII letters in lower case, and path."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(CAPITALS), found[2]) if found else ("", "")


def fitting_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest rule for an address and its verdict; ``rules`` lists them by host."""
    labels = host.split(".")
    fitting = [(name + start, verdict) for name in (".".join(labels[i:]) for i in range(len(labels)))
               for start, verdict in rules.get(name, ()) if path.startswith(start)]
    return max(fitting, key=lambda rule: len(rule[0]), default=None)


@lru_cache(maxsize=4)
def automaton(topics: tuple[tuple[str, str], ...], soft_needed: int):
    """An Aho-Corasick automaton over the strict and soft terms of each topic, with each term's weight by topic."""
    import ahocorasick

    weights: dict[str, dict[int, int]] = {}
    for topic, (strict, soft) in enumerate(topics):
        for terms, weight in ((soft, 1), (strict, soft_needed)):
            for term in terms.split():
                weights.setdefault(term, {})[topic] = weight
    built = ahocorasick.Automaton()
    for term, by_topic in weights.items():
        built.add_word(term, (term, by_topic))
    built.make_automaton()
    return built


def term_weight(address: str, terms) -> int:
    """The highest sum, over the topics, of the weights of the different terms that stand alone in an address."""
    found = {}
    inside = lambda at: 0 <= at < len(address) and address[at].isascii() and address[at].isalnum()
    for end, (term, by_topic) in terms.iter(address):
        if not inside(end + 1) and not inside(end - len(term)):
            found[term] = by_topic
    sums = Counter()
    for by_topic in found.values():
        sums.update(by_topic)
    return max(sums.values(), default=0)


def judge_urls(pages: DataFrame, url: str = "url", rules=RULES, topics=TOPICS, soft_needed: int = SOFT_NEEDED) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (NULL where none fits) and ``verdict``."""
    by_host: dict[str, list[tuple[str, str]]] = {}
    for rule, verdict in rules:
        host, _, path = rule.partition("/")
        by_host.setdefault(host, []).append(("/" + path, verdict))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        terms = automaton(tuple(topics.values()), soft_needed)
        rows = []
        for address in urls:
            host, path = split_address(address)
            rule = fitting_rule(host, path, by_host)
            if rule is None:
                blocked = term_weight((address or "").translate(CAPITALS), terms) >= soft_needed
                rule = None, "block" if blocked else "allow"
            rows.append((host, path, *rule))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return pages.select(*own, judged(F.col(url)).alias("_judged")).select(*own, "_judged.*")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict of every page's address."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")
