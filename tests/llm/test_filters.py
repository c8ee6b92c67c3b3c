import re
from collections import Counter

import pytest

import estatelens.llm.decontamination as decontamination
from estatelens.llm.decontamination import find_benchmark_passages, remove_benchmark_passages
from estatelens.llm.secrets import RULES, find_secrets, redact_secrets, trigram_query
from estatelens.llm.surrogates import replace_personal_data
from estatelens.llm.toxicity import TermAutomaton, learn_toxicity, remove_toxic, toxicity_scores

ITEMS = [
    (1, "the quick brown FOX jumps over the lazy dog by the river"),
    (2, "cödé 日本語"),
    (3, None),
    (4, "..."),
    (5, "word " * 12),
]


@pytest.mark.parametrize("scan_bytes", [16 << 20, 40])
def test_benchmark_passages_of_odd_rows(spark, odd_docs, no_docs, monkeypatch, scan_bytes):
    monkeypatch.setattr(decontamination, "SCAN_BYTES", scan_bytes)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in find_benchmark_passages(odd_docs, items).collect()}
    fox = {(i, 16, 12, ("1",)) for i in (1, 2, None)}
    rest = {(3, 0, 0, ()), (4, 0, 0, ()), (5, 0, 0, ()), (6, 9, 2, ("2",)), (7, 30_000, 30_000, ("5",)), (8, 1, 0, ())}
    assert {x for x in found if x[0] != 6} == fox | {x for x in rest if x[0] != 6}
    assert [x[2:] for x in found if x[0] == 6] == [(2, ("2",))]
    kept = remove_benchmark_passages(odd_docs, items)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 8}
    cleaned = {r.doc_id: r.text for r in remove_benchmark_passages(odd_docs, items, whole_documents=False).collect()}
    assert cleaned[1].split() == ["bank", "at", "noon", "today"]
    assert cleaned[3] is None
    assert find_benchmark_passages(no_docs, items).count() == find_benchmark_passages(no_docs, items.limit(0)).count() == 0


#: Made-up credentials.
SECRETS = [
    'Password = "hunter2hunter2"', "token:token:abcdefgh", "api_key: abc", "APIKEY='x.y/z+1='", "AKIA" + "Q7" * 8, "AKIA123",
    "0123456789abcdef01234567", "é token = 0123456789abcdef0123456789", "tokens are nice", "-----BEGIN RSA PRIVATE KEY-----",
]


def test_secrets_equal_a_full_search(spark, odd_docs, no_docs):
    rows = [(100 + k, text) for k, text in enumerate(SECRETS)] + [(200, " ".join(SECRETS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))

    def search(text):
        spans = [
            (m.start(), k, rule.kind, m.end())
            for k, rule in enumerate(RULES)
            for m in re.finditer(rule.pattern, text or "", re.ASCII)
            if len(m[rule.measured]) >= rule.least
        ]
        return tuple((kind, start, end) for start, _, kind, end in sorted(spans))

    found = Counter((r.doc_id, tuple(map(tuple, r.spans))) for r in find_secrets(docs).collect())
    assert found == Counter((r.doc_id, search(r.text)) for r in docs.collect())
    redacted = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert redacted[100] == '[secret]"' and redacted[108] == "tokens are nice" and redacted[3] is None
    assert redacted[107] == "é [secret]"
    assert redact_secrets(odd_docs).columns == odd_docs.columns and find_secrets(no_docs).count() == 0


def test_trigram_queries():
    assert trigram_query("abcd+") == [{frozenset(["abc"])}] or trigram_query("abcd+")[0] == {frozenset(["abc"])}
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("x?(?:foo|BARS)") and trigram_query("(?:foo|ab)x*") == []


def test_automaton_takes_one_edit_and_stems():
    terms = TermAutomaton({"stupid": 2.0, "vile*": 3.0, "rat": 1.0})
    for word in ("stupid", "stuppid", "stpid", "stupjd", "tupid", "stupids"):
        assert max(terms.match(word)) == 2.0, word
    assert terms.match("stupid") == (2.0, 0.0) and terms.match("stuppid") == (0.0, 2.0)
    assert terms.match("vileness") == (3.0, 0.0) and terms.match("rat") == (1.0, 0.0)
    assert all(terms.match(word) == (0.0, 0.0) for word in ("stuppidd", "vole", "rats", "cat", ""))


def test_toxicity_is_learned_and_quotes_are_told_apart(spark, odd_docs, no_docs):
    """Made-up texts: an invented insult marks the toxic ones."""
    rows = [(k, f"you {'grobnik' if k % 4 == 0 else 'friend'} number {k} walk home", int(k % 4 == 0)) for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    new = [(1, "what a grobnik"), (2, "what a friend"), (3, "what a grobnikk"), (4, None), (5, 'he said "what a grobnik" to us')]
    scores = {r.doc_id: r.score for r in toxicity_scores(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 > scores[5] >= scores[2] == scores[4]
    used, quoted = model.features(["you grobnik", 'he said "you grobnik" to us'])
    assert used[0] > 0 == used[1] and quoted[1] > 0 == quoted[0]
    assert remove_toxic(odd_docs, model).count() == odd_docs.count()
    nothing = learn_toxicity(no_docs, docs.select("doc_id", "toxic"))
    assert {r.score for r in toxicity_scores(odd_docs, nothing).collect()} == {0.0}


def test_surrogates_keep_kind_form_and_identity(spark, odd_docs, no_docs):
    """Made-up people and numbers."""
    texts = [
        "Mr. John Smith (john@corp.example.org) knows Mr. Smith and Mrs. Ann Miller.",
        "Write to john@corp.example.org or call +1 (212) 555-0101 from 10.0.0.1.",
        "Card 4111 1111 1111 1111, again 4111 1111 1111 1111; г-жа Анна Петрова.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    people = re.fullmatch(r"Mr\. (\w+) (\w+) \((\w+@\w+\.\w+\.org)\) knows Mr\. (\w+) and Mrs\. (\w+) (\w+)\.", found[0])
    assert people[2] == people[4] != people[6] and people[3] in found[1]
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4} from \d+\.\d+\.\d+\.\d+\.$", found[1])
    card, again = re.findall(r"\d{4} \d{4} \d{4} \d{4}", found[2])
    digits = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(card.replace(" ", "")))]
    assert card == again != "4111 1111 1111 1111" and sum(d - 9 * (d > 9) for d in digits) % 10 == 0
    assert re.search(r"г-жа [А-Яа-я]+ [А-Яа-я]+\.$", found[2]) and "Петрова" not in found[2]
    assert not any(real in " ".join(found.values()) for real in ("Smith", "john@", "555-0101", "10.0.0.1", "Miller"))
    same = Counter((r.doc_id, r.text) for r in replace_personal_data(odd_docs, "key").collect())
    assert same == Counter((r.doc_id, r.text) for r in odd_docs.collect()) and replace_personal_data(no_docs, "k").count() == 0


def test_surrogates_follow_a_person_through_a_text(spark):
    """Made-up people, named again without a form of address, in capitals and in other scripts."""
    texts = [
        "Mr. John Smith came. Smith left early, and John Smith called back. That was Smith's car, said MR JOHN SMITH.",
        "Dr. Anna Müller wrote to JOHN@corp.example.org and john@corp.example.org; Anna is in.",
        "Call 212-555-0101, +1 212 555 0101 or (212) 555-0101 from 2001:db8::ff00:42:8329.",
        "г-жа Анна Петрова; κα Ελένη Παππά",
        "Smith is a trade.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    found = {i: r.text for i, r in rows.items()}
    given, last = re.match(r"Mr\. (\w+) (\w+) came", found[0]).groups()
    assert found[0] == texts[0].replace("John", given).replace("Smith", last).replace("JOHN", given.upper()).replace("SMITH", last.upper())
    assert rows[0].n_replaced == 6
    anna, mail, again, once_more = re.fullmatch(r"Dr\. (\w+) \w+ wrote to (\S+) and (\S+); (\w+) is in\.", found[1]).groups()
    assert anna == once_more != "Anna" and mail.lower() == again != "john@corp.example.org"
    phones = re.fullmatch(r"Call (\d{3}-\d{3}-\d{4}), \+1 (\d{3} \d{3} \d{4}) or (\(\d{3}\) \d{3}-\d{4}) from [0-9a-f:]+\.", found[2]).groups()
    assert len({re.sub(r"\D", "", p) for p in phones}) == 1 and "555-0101" not in found[2] and "8329" not in found[2]
    assert re.fullmatch(r"г-жа [А-Яа-я]+ [А-Яа-я]+ова; κα [Α-Ωα-ωΆ-ώ]+ [Α-Ωα-ω]+", found[3]) and "Петрова" not in found[3]
    assert found[4] == texts[4]


def test_surrogates_stay_distinct_where_few_are_possible(spark):
    docs = spark.createDataFrame([(k, f"{k // 10}@{k % 10}.io") for k in range(100)], "doc_id long, text string")
    found = [r.text for r in replace_personal_data(docs, "key").collect()]
    assert len(set(found)) == 100 and not set(found) & {r.text for r in docs.collect()}


def test_people_with_one_last_name_stay_apart(spark):
    """Made-up people: more given names of a gender than there are listed ones to stand in for them."""
    given = [a + b for a in ("Jo", "Pa", "Ti", "Ru", "Wi") for b in ("hn", "ul", "mo", "ben")]
    people = [f"{address} {name} Smith" for address in ("Mr", "Mrs") for name in given]
    docs = spark.createDataFrame(list(enumerate([*people, people[0]])), "doc_id long, text string")
    found = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    assert len(set(found.values())) == len(people) and found[0] == found[len(people)]
    assert len({text.split()[2] for text in found.values()}) == 1
    assert all(re.fullmatch(r"Mrs? [A-Z][a-z]+ [A-Z][a-z]+", text) for text in found.values())
    assert not {text.split()[1] for text in found.values()} & set(given)


def test_phone_numbers_end_before_other_numbers(spark):
    """Made-up phone numbers and network addresses."""
    phones = ["+1 (826) 555-4081", "+44 20 7946 0958"]
    rest = ["", " 190.137.223.204", " 2024", " 12.50"]
    docs = spark.createDataFrame([(k, p + r) for k, (p, r) in enumerate((p, r) for p in phones for r in rest)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    for first in (0, 4):
        phone = found[first]
        assert phone not in phones and found[first + 2] == phone + " 2024" and found[first + 3] == phone + " 12.50"
        address = found[first + 1].removeprefix(phone + " ")
        assert re.fullmatch(r"(?:\d{1,3}\.){3}\d{1,3}", address) and address != "190.137.223.204"
