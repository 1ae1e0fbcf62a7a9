"""Regex patterns that distinguish unknown person names from other capitalised words."""

# Greetings, introductions and form labels that directly precede a name (case-insensitive).
PREFIX_CUES = (
    "dear|hello|hi|regards,|sincerely,|thanks to|name is|named|signed by|written by|sent by|contact|met|met with|"
    "spoke to|spoke with|according to|name:|author:|customer:|member:|patient:|attn:|"
    "hola|estimado|estimada|me llamo|nombre:|bonjour|chère|je m'appelle|nom:|ich heiße|меня зовут"
)

# Verbs, ages and email addresses that directly follow a name and indicate a person.
SUFFIX_CUES = (
    r" (?:said|says|wrote|writes|asked|told|replied|explained|signed|borrowed|was born|died|lives|works|"
    r"dijo|escribió|a dit|a écrit|sagte|schrieb|сказала?)(?!\p{L})|, aged \d| [<(][^\s@]{1,64}@"
)

# Some of the world's most common surnames, plus typical surname prefixes and suffixes.
SURNAME = (
    "Ahmed|Chen|Fernández|García|González|Hernández|Huang|Johnson|Jones|Khan|Kim|Kumar|Liu|López|Martínez|Müller|"
    "Nguyen|Patel|Rodríguez|Rossi|Sato|Schmidt|Sharma|Silva|Singh|Smith|Suzuki|Tanaka|Wang|Williams|Yang|Zhang|"
    r"(?:Mc|O['’])\p{Lu}\p{Ll}++|\p{Lu}\p{Ll}{2,30}(?:enko|escu|opoulos|shvili|wicz|wski|wska)"
)

# Capitalised words to exclude from person names: sentence openers, dates and organisation terms.
NAME_STOPWORDS = (
    "After|And|As|At|But|Dear|For|From|Hello|Hi|If|In|Later|On|Our|So|That|The|Then|This|Today|When|With|Yesterday|"
    "Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday|"
    "January|February|March|July|September|October|November|December|"
    "Agency|Bank|Company|Contact|Council|Court|Customer|Department|Foundation|Group|House|Inc|Institute|Library|"
    "License|Ltd|Ministry|Nations|News|Office|Service|States|Street|Support|Team|Times|University"
)

# Chinese and Japanese: common surnames, and the honorifics that follow a name.
HAN_SURNAME = "[王李张張刘劉陈陳杨楊黄黃赵趙吴吳周徐孙孫马馬朱胡郭何林罗羅]|佐藤|鈴木|高橋|田中|伊藤|渡辺|山本|中村|山田"
HAN_HONORIFIC = "先生|女士|小姐|老师|教授|医生|さん|様|氏"

# Arabic forms of address, and "my name is".
ARABIC_PREFIX_CUES = "السيد|السيدة|الآنسة|الدكتور|الدكتورة|الأستاذ|الأستاذة|اسمي"
