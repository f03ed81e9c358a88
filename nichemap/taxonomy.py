"""The category taxonomy and the rules for normalizing free-form labels to it."""

# Category labels, sorted by code point. A label's index is its id.
LABELS = (
    "IT",
    "게임",
    "결혼/연애",
    "교육",
    "다이어트/건강보조식품",
    "만화/애니/툰",
    "문구/완구",
    "미술/디자인",
    "반려동물",
    "베이비/키즈",
    "뷰티",
    "브랜드공식계정",
    "사진/영상",
    "셀럽",
    "스포츠",
    "시사",
    "엔터테인먼트",
    "여행/관광",
    "유명장소/핫플",
    "일상",
    "자동차/모빌리티",
    "짤/밈",
    "취미",
    "패션",
    "푸드",
    "홈/리빙",
)

FALLBACK_LABEL = (
    "일상"  # "Daily life": the default for accounts whose posts cannot be scored.
)
REJECT_LABEL = (
    "기타"  # "Other": marks an invalid reply and is not one of the categories.
)
NO_REPLY = "Unknown"  # Placeholder reply for a failed chat call.
LABEL_SEPARATOR = "@"

# Phrases indicating that a chat model apologised or asked for more input instead of answering.
REFUSAL_PHRASES = (
    "사용자 정보가 제공되지 않았습니다",
    "죄송하지만",
    "정보가 부족하여",
    "입력해 주시면",
    "제공해주시면",
    "추천해 드리겠습니다",
    "분류할 수 없습니다",
    "주세요",
)

# Maps keywords in out-of-taxonomy labels to canonical labels. Earlier rules take precedence.
KEYWORD_RULES = {
    "프리다이빙": "스포츠",
    "골린이": "스포츠",
    "골프": "스포츠",
    "러닝용품": "스포츠",
    "낚시": "취미",
    "타투": "미술/디자인",
    "문예": "미술/디자인",
    "환경/지속가능성": "시사",
    "환경보호": "시사",
    "퍼스널브랜딩": "브랜드공식계정",
    "음악": "엔터테인먼트",
    "육아/키즈": "베이비/키즈",
    "명품": "패션",
    "문학/책": "시사",
    "국립현대미술관": "여행/관광",
    "먹방유튜버": "푸드",
    "부동산": "기타",
    "경제": "교육",
}

# Minority classes, and the target number of training rows for each after upsampling.
RARE_LABELS = (
    "브랜드공식계정",
    "취미",
    "게임",
    "시사",
    "문구/완구",
    "셀럽",
    "자동차/모빌리티",
    "만화/애니/툰",
    "짤/밈",
    "사진/영상",
    "IT",
    "교육",
    "결혼/연애",
    "미술/디자인",
)
CLASS_TARGETS = dict.fromkeys(RARE_LABELS, 500)
