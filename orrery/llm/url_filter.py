"""URL filter: site rules first, then a weighted vocabulary of words in the address.

One automaton finds all vocabulary terms in one pass over the address.  A term
or its plural counts only where it stands on its own, between characters that
are neither letters nor digits.  One strict term rejects the address, and so do several
different soft terms; a soft term alone proves nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Terms that alone mark a site as adult content, gambling or spam, in several languages.
STRICT_TERMS = tuple((
    "blowjob bokep bukkake camgirl camsex cumshot deepthroat escort-service freeporn fuck fucking gangbang handjob hardcore-sex "
    "hentai livesex milf naked-girl nude-girl porn porno pornografia pornografía pornografie pornographie pornographic "
    "pornography pornhub pornstar putaria redtube sex-cam sexcam sexchat sexfilm sexkontakte sextape sexvideo xhamster xnxx "
    "xvideo youporn порно "
    "bukmacher caca-niqueis caça-níqueis canli-bahis casino casinò gluecksspiel glücksspiel gokkast gokkasten judi-online kasyno "
    "kasyna kazino kumarhane machine-a-sous machines-a-sous onlinecasino slot-gacor slot-machine spielautomat spielautomaten "
    "spielothek sportsbook togel tragamonedas tragaperras казино "
    "kamagra levitra viagra warez").split())
#: Terms of the same subjects that also stand in good addresses, and reject only in company.
SOFT_TERMS = tuple((
    "bdsm erotic erotica erotik erotika erotique escort fetish nackt naked nude nudity desnuda sex sexe sexo sexy sesso striptease "
    "swinger xxx "
    "apuesta aposta bahis bet betting bingo blackjack bookie bookmaker gambling jackpot lottery lotto poker roulette scommesse "
    "slot sportwetten wager wetten ставки "
    "cialis crack keygen malware payday phishing pill spam steroid torrent tramadol xanax").split())


class Rule(NamedTuple):
    """Verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to ``?`` or ``#``; empty if the url has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _automaton(strict: Collection[str], soft: Collection[str]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            for form in (term, term + "s"):
                automaton.add_word(form, (form, term, is_strict))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def vocabulary_rejects(address: str, automaton, soft_hits: int) -> bool:
    """Whether one strict term or ``soft_hits`` different soft terms stand in a lower-case address."""
    if not len(automaton):
        return False
    soft: set[str] = set()
    for last, (form, term, is_strict) in automaton.iter(address):
        start = last - len(form) + 1
        if start and address[start - 1].isalnum() or address[last + 1:last + 2].isalnum():
            continue
        if is_strict:
            return True
        soft.add(term)
    return len(soft) >= soft_hits


def longest_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule that fits; ``rules`` are filed by host."""
    labels = host.split(".")
    fits = [rule for i in range(len(labels)) for rule in rules.get(".".join(labels[i:]), ())
            if path.startswith(rule.path)]
    return max(fits, key=lambda rule: (len(str(rule)), str(rule)), default=None)


def judge_url(url: Column, rules: Sequence[Rule] = (), strict: Collection[str] = STRICT_TERMS,
              soft: Collection[str] = SOFT_TERMS, soft_hits: int = 2) -> Column:
    """Struct of ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for an address.

    The longest rule that fits decides; of equally long ones, the later in
    code-point order.  Without a rule (null), the vocabulary decides over all
    that follows ``://``, with %-escapes decoded.  A url that is null, empty or lacks ``://`` has neither
    host nor path and is allowed: nothing speaks against it.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    built: list = []

    def judge(hosts: pa.Array, paths: pa.Array, addresses: pa.Array) -> pa.Array:
        if not built:
            built.append(_automaton(strict, soft))
        out = []
        for host, path, address in zip(hosts.to_pylist(), paths.to_pylist(), addresses.to_pylist()):
            rule = longest_rule(host, path, by_host)
            blocked = vocabulary_rejects(unquote(address).lower(), built[0], soft_hits)
            out.append({"host": host, "path": path, "rule": str(rule) if rule else None,
                        "verdict": rule.verdict if rule else "block" if blocked else "allow"})
        return pa.array(out, pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "verdict")]))

    address = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return F.arrow_udf(judge, "host string, path string, rule string, verdict string")(url_host(url), url_path(url), address)
