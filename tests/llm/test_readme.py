"""Check that the examples in the millrace.llm README run as written."""

import re
from importlib import resources

from millrace.llm.tables import read_table, read_training_labels


def test_readme_python_examples_run(spark, sample_corpus_dir, tmp_path):
    namespace = {
        "spark": spark,
        "root": str(tmp_path),
        "docs": read_table(spark, sample_corpus_dir, "documents"),
        "pages": read_table(spark, sample_corpus_dir, "pages"),
        "labels": read_training_labels(spark, sample_corpus_dir, "toxic"),
    }
    readme = (
        resources.files("millrace.llm")
        .joinpath("README.md")
        .read_text(encoding="utf-8")
    )
    for example in re.findall("```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert namespace["sequences"].count() > 0
    assert [record.page_id for record in namespace["one_record"].collect()] == [7]
