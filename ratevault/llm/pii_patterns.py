"""Java regex patterns, given names and alphabets used to detect and replace PII."""

from __future__ import annotations

import string
from typing import NamedTuple


class PiiPattern(NamedTuple):
    """Regexes for a mention's prefix (``lead``), ``value`` and suffix (``tail``). Only the value is replaced."""

    kind: str
    value: str
    lead: str = ""
    tail: str = ""

    @property
    def in_text(self) -> str:
        return f"(?:{self.lead})(?:{self.value})(?:{self.tail})"

    @property
    def whole(self) -> str:
        return f"^({self.lead})({self.value})({self.tail})$"


_EMAIL_LOCAL_PART = r"[\p{L}\d][\p{L}\d._%+-]{0,63}+"
_DOMAIN_LABEL = r"[\p{L}\d-]{1,63}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_SECRET_KEYWORD = (
    r"""(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']? {0,3}"""
)
# To distinguish secrets from prose, an unquoted value after a colon needs a digit nearby or anywhere in the value.
_DIGIT_LOOKAHEAD = r"""(?=\S{0,64}\d|[^\s"',;\d]*+\d)"""

# Identifier patterns, in order of precedence.
IDENTIFIERS = (
    PiiPattern(
        "email",
        rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{0,8}}",
        tail=r"\.\p{L}{2,24}",
    ),
    PiiPattern(
        "secret",
        r"""[^\s"',;]{6,}+""",
        rf"""{_SECRET_KEYWORD}(?:= {{0,3}}["']?|: {{0,3}}(?:["']|{_DIGIT_LOOKAHEAD}))""",
    ),
    PiiPattern("secret", r"[A-Z\d]{16}", "AKIA|ASIA"),
    PiiPattern(
        "secret", r"[A-Za-z\d_-]{20,}+", "gh[pousr]_|xox[abp]-|[sr]k_live_|AIza"
    ),
    PiiPattern("phone", r"(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}", r"\+1[ .-]?"),
    PiiPattern("phone", r"\(?\d(?:[ ().-]{0,2}\d){6,10}(?![.-]\d)", r"\+\d{1,3}[ .-]?"),
    PiiPattern("phone", r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"),
    PiiPattern("card", r"\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})"),
    PiiPattern("ssn", r"\d{3}-\d\d-\d{4}"),
    PiiPattern("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    PiiPattern(
        "ipv6",
        rf"\p{{XDigit}}{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
    ),
)

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Angela Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth Emily "
        "Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria "
        "Marie Mary María Michelle Monika Nancy Olivia Patricia Priya Rachel Rebecca Sabine Sandra Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alexander Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Edward François George "
        "Hans Henry Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel "
        "Mohammed Nicolas Oliver Paul Pedro Peter Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
}
TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra)\.?|Herr|Frau|Monsieur|Madame|Señora?|[Гг]осподин|[Гг]оспожа"
# Gendered suffixes are preserved so that all forms of a surname share the same surrogate stem.
SURNAME = PiiPattern(
    "surname", r".{2,}?", "", r"(?iu:(?:ов|ев|ёв|ин)а?|ский|ская|ος|ης|ας|ου)?"
)

# Each replacement comes from the first alphabet containing the character, which keeps words pronounceable.
ALPHABETS = (
    string.digits,
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "àáâäèéêíóôöúü",
    "аеёиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "йъь",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
HEX_ALPHABETS = (string.digits, "abcdef")
# Other letters fall back to their script's alphabet, or to Latin if the script is not listed.
SCRIPT_ALPHABETS = {
    "Cyrillic": "бвгдклмнпрст",
    "Greek": "βγδκλμνπρστ",
    "Hebrew": "אבגדהוזחטיכלמנסעפצקרשת",
    "Arabic": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    "Devanagari": "कखगचजटडतदनपबमयरलवसह",
    "Hiragana": "あいうえおかきくけこさしすせそたちつてと",
    "Katakana": "アイウエオカキクケコサシスセソタチツテト",
    "Hangul": "가나다라마바사아자차카타파하",
    "Han": "一二三山川日月木林水火金土天文明",
}
