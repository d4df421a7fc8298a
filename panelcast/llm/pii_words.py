"""Lowercase gazetteers and cue words used by the PII labelers."""

# Frequent names from many languages, excluding those that are also common words.
GIVEN_NAMES = frozenset("""
    adam ahmed aisha alejandro alex alexander ali alice amanda amir amit ana andrea andreas andrew
    anna anne anthony antonio barbara benjamin brian carlos carmen caroline catherine charles chris
    christopher claudia daniel david dmitri dolores edward elena elizabeth emily emma eric eva
    fatima francesca francisco françois françoise george giovanni giuseppe hannah hans hassan helen
    henry hiroshi ibrahim ingrid isabel isabelle ivan jacques james jane jason javier jean jennifer
    jessica joão john jonathan jorge josé joseph juan julia jürgen karen kate kenji kevin klaus lars
    laura linda lisa lucas lucía luis manuel marco margaret maria maría marie mary matthew mehmet
    michael michel michelle miguel mohammed monika muhammad nancy natalia nathalie nicolas olga
    oliver olivia omar patricia patrick paul pedro peter philippe pierre piotr priya rachel rahul
    raj rebecca richard robert ryan sabine samuel sandra sara sarah simon sofia sophie stefan
    stephen steven susan thomas tom ursula wei william wolfgang yuki yusuf
    """.split())
FAMILY_NAMES = frozenset("""
    adams ahmed ali allen anderson baker becker bernard brown campbell chen clark cohen costa davis
    díaz doe dubois dupont durand evans fernández fischer garcia garcía gómez gonzalez gonzález
    gupta harris hassan hernandez hoffmann huang jackson johnson jones kelly khan kim kumar laurent
    lee lefebvre leroy lewis li liu lopez lópez martin martinez martínez meyer miller mitchell moore
    moreau müller murphy nelson nguyen novak oliveira patel pérez roberts robinson rodriguez
    rodríguez rossi sánchez santos sato schmidt schneider schulz scott sharma silva singh smith
    suzuki tanaka taylor thompson tran wagner walker wang weber williams wilson wong wright wu yang
    yilmaz zhang
    """.split())
# Family name suffixes and name particles from many languages.
FAMILY_NAME_SUFFIXES = tuple("""
    akis awa berg czyk elli enko escu etti ev eva ez ian ić ini mann moto mura nen oglu oğlu oulos
    ov ova ová quist sen ska ski sky son stein ström ucci vich wicz yan zadeh
    """.split())
NAME_PARTICLES = (
    "al",
    "bin",
    "da",
    "de",
    "del",
    "den",
    "der",
    "di",
    "dos",
    "ten",
    "ter",
    "van",
    "von",
)
TITLES = ("dr", "frau", "herr", "mme", "mr", "mrs", "ms", "prof", "sr", "sra")

# Words indicating that a capitalised phrase is a sentence start, a place or an organisation.
NON_PERSON_WORDS = frozenset("""
    airport and avenue bank center city college company corp county das de der die el en et for from
    gmbh hospital hotel in inc institute is it la las le les los ltd museum new north of on park que
    river road school south square state street that the this to und university was west with
    """.split())
# Suffixes of common nouns, adjectives and adverbs.
COMMON_WORD_SUFFIXES = tuple(
    "able ally ful ics ious ity ment ments ness ology sion tion tions".split()
)
# Capitalised words that can precede a name but are not part of it.
NAME_LEADING_WORDS = frozenset("""
    after although ask but call captain contact dear director hello hi however if judge later
    meanwhile meet president professor senator thank thanks then today tomorrow when while yesterday
    monday tuesday wednesday thursday friday saturday sunday
    """.split()).union(TITLES)
# Cue words directly before a person's name, directly after one, and directly before a non-person name.
PERSON_LEFT_CUES = frozenset("""
    ask asked aunt author brother by colleague contact daughter director father friend hello hi
    hired husband interviewed invited judge manager married met mother neighbor neighbour nurse
    officer president professor senator sister son thank thanked thanks told uncle wife
    """.split())
PERSON_RIGHT_CUES = frozenset("""
    aged agreed answered argued asked believes complained died explained graduated laughed lives
    married recalled replied resigned retired said says smiled spoke testified thinks told who
    whose writes wrote
    """.split())
NON_PERSON_LEFT_CUES = frozenset(
    "a across an at in inside into near on our the this using via".split()
)
STREET_TYPES = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace way".split()
)
# API key prefixes of widely used services.
API_KEY_PREFIXES = tuple(
    "AKIA ASIA AIza ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)

# Cue words that typically appear shortly before each kind of PII.
_EMAIL_CUES = "contact e-mail email mail mailto write"
_IP_CUES = "address client from host ip server"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono telephone téléphone"
CUES_BY_KIND = {
    kind: frozenset(words.split())
    for kind, words in {
        "email": _EMAIL_CUES,
        "ip": _IP_CUES,
        "card": "amex card credit debit mastercard visa",
        "phone": _PHONE_CUES,
        "masked_email": _EMAIL_CUES,
        "ipv6": _IP_CUES,
        "account": "account amex card compte cuenta iban konto",
        "national_id": "insurance security ssn taxpayer",
        "local_phone": _PHONE_CUES,
        "birth_date": "birth birthday born dob geboren nacida nacido naissance",
        "secret": "apikey bearer key passphrase passwd password passwort pwd secret token",
        "address": "address deliver lives living resides ship",
        "person": f"{' '.join(TITLES)} dear name named patient regards signed sincerely",
    }.items()
}
# Cue words indicating that the following number or code is not PII.
NEGATIVE_CUES = frozenset(
    "build checksum commit digest doi hash invoice isbn md order serial sha sku version".split()
)
