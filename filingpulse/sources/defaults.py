"""Built-in default configuration. Callers can override any of it."""

# Event type, severity (1 to 5), rule-based sentiment and affected business function.
EVENT_PROFILES = (
    ("EARNINGS_RELEASE", 4, "WATCH", "ALL_SECTORS"),
    ("ASSET_ACQUISITION", 5, "BULLISH", "FINANCE_STRATEGY"),
    ("MATERIAL_AGREEMENT", 3, "BULLISH", "LEGAL_STRATEGY"),
    ("EXECUTIVE_CHANGE", 4, "BEARISH", "GOVERNANCE"),
    ("RESTRUCTURING_LAYOFFS", 5, "BEARISH", "OPERATIONS_HR"),
    ("BANKRUPTCY", 5, "CRITICAL", "FINANCE_LEGAL"),
    ("AGREEMENT_TERMINATION", 3, "BEARISH", "LEGAL_STRATEGY"),
    ("ASSET_IMPAIRMENT", 4, "BEARISH", "FINANCE_ACCOUNTING"),
    ("EXCHANGE_DELISTING", 5, "CRITICAL", "FINANCE_COMPLIANCE"),
    ("AUDITOR_CHANGE", 4, "BEARISH", "FINANCE_COMPLIANCE"),
    ("CHARTER_AMENDMENT", 2, "NEUTRAL", "GOVERNANCE_LEGAL"),
    ("REGULATION_FD", 2, "NEUTRAL", "INVESTOR_RELATIONS"),
    ("FINANCIAL_STATEMENTS", 3, "WATCH", "FINANCE_ACCOUNTING"),
    ("OTHER_MATERIAL_EVENT", 2, "WATCH", "GENERAL"),
    ("OTHER", 1, "NEUTRAL", "GENERAL"),
    ("UNKNOWN", 1, "NEUTRAL", "GENERAL"),
)

# Sentiment classifier input template for each event type.
EVENT_TEMPLATES = {
    "EARNINGS_RELEASE": "The figures of {company} for the past period are out.",
    "ASSET_ACQUISITION": "With a promising purchase closed, {company} looks for growth and gains.",
    "MATERIAL_AGREEMENT": "A favorable new contract should benefit {company} and lift its sales.",
    "EXECUTIVE_CHANGE": "An abrupt change at the top puts the plans of {company} in doubt.",
    "RESTRUCTURING_LAYOFFS": "A painful decline and weak orders force {company} to shed staff.",
    "BANKRUPTCY": "Insolvent and in default, {company} asks a court to halt its collapse.",
    "AGREEMENT_TERMINATION": "A contract of {company} is over, a setback that may hurt its sales.",
    "ASSET_IMPAIRMENT": "Weak demand made {company} cut the book value of assets and take a loss.",
    "EXCHANGE_DELISTING": "A breach of listing rules and a failure to cure it threaten {company}.",
    "AUDITOR_CHANGE": "The abrupt exit of its accountants leaves doubt about {company}'s books.",
    "CHARTER_AMENDMENT": "The founding documents of {company} have new wording.",
    "REGULATION_FD": "What {company} told analysts is now open to everyone.",
    "FINANCIAL_STATEMENTS": "Accounts and attachments from {company} are now on file.",
    "OTHER_MATERIAL_EVENT": "There is further news from {company} that holders may want to read.",
    "OTHER": "There is a general notice from {company}.",
    "UNKNOWN": "There is a notice from {company} that names no subject.",
}

# Form 8-K item codes that map to a dedicated event type.
ITEM_EVENT_TYPES = {
    "1.01": "MATERIAL_AGREEMENT",
    "1.02": "AGREEMENT_TERMINATION",
    "1.03": "BANKRUPTCY",
    "2.01": "ASSET_ACQUISITION",
    "2.02": "EARNINGS_RELEASE",
    "2.05": "RESTRUCTURING_LAYOFFS",
    "2.06": "ASSET_IMPAIRMENT",
    "3.01": "EXCHANGE_DELISTING",
    "4.01": "AUDITOR_CHANGE",
    "5.02": "EXECUTIVE_CHANGE",
    "5.03": "CHARTER_AMENDMENT",
    "7.01": "REGULATION_FD",
    "8.01": "OTHER_MATERIAL_EVENT",
    "9.01": "FINANCIAL_STATEMENTS",
}

# A basic business news sentiment lexicon for the built-in scorer.
POSITIVE_WORDS = """
    advantage beat benefit boost excellent expansion favorable gain gains growth healthy improve
    improved lift outperform profitable progress promising rebound recovery robust strong stronger
    success successful surplus upgrade
""".split()
NEGATIVE_WORDS = """
    abrupt adverse breach collapse crisis decline default deficit dispute doubt downgrade failure
    fraud hurt insolvent lawsuit loss losses painful penalty poor setback shortfall slump threaten
    weak weaker
""".split()
