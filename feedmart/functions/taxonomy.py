"""Normalisation rules for the tag catalogs' category and business-line names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category rules in order; the first match wins.  Each rule: (substrings, exact values, result).
CATEGORY_RULES = [
    (["保险"], ["新闻资讯", "科技服务", "婚恋交友", "医疗健康", "航旅", "军事应用", "智能设备",
              "运动", "天气", "证券财经", "网赚"], "保险"),
    (["游戏"], ["传奇", "三国", "仙侠"], "游戏"),
    (["教育"], ["K12", "k12"], "教育"),
    ([], ["支付", "测试"], "信用卡"),
    ([], ["高企", "空调地暖", "跨境电商", ""], "其他"),
    ([], ["家装", "装修", "家装-家博会", "家装-婚博会"], "装修"),
    (["培训"], [], "培训"),
]

# Business-line rules in order; the first match wins.  Each rule: (substrings, result).
LINE_RULES = [
    (["智赋"], "智能增长线_智赋"),
    (["智弈"], "智能增长线_智弈"),
    (["智能"], "智能增长线_智汇"),
    (["金融"], "金融线"),
    (["平台", "di", "DI"], "平台"),
]

# After both stages: a growth line (contains 智能) is re-assigned by its category.
LINE_OVERRIDES = [("其他", "智能增长线_智赋"), ("接码欺诈", "智能增长线_智弈")]
GROWTH_MARK = "智能"


def _matches(col: Column, substrings, values) -> Column:
    tests = [col.contains(s) for s in substrings]
    if values:
        tests.append(col.isin(list(values)))
    cond = tests[0]
    for t in tests[1:]:
        cond = cond | t
    return F.coalesce(cond, F.lit(False))


def normalize_category(cate: Column) -> Column:
    out = None
    for substrings, values, result in CATEGORY_RULES:
        cond = _matches(cate, substrings, values)
        out = F.when(cond, F.lit(result)) if out is None else out.when(cond, F.lit(result))
    return out.otherwise(cate)


def normalize_line(plat: Column) -> Column:
    out = None
    for substrings, result in LINE_RULES:
        cond = _matches(plat, substrings, [])
        out = F.when(cond, F.lit(result)) if out is None else out.when(cond, F.lit(result))
    return out.otherwise(plat)


def override_line(line: Column, category: Column) -> Column:
    growth = F.coalesce(line.contains(GROWTH_MARK), F.lit(False))
    out = line
    for cate, result in reversed(LINE_OVERRIDES):
        out = F.when(growth & F.coalesce(category == cate, F.lit(False)), F.lit(result)).otherwise(out)
    return out
