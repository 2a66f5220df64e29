"""The command line for corpus reports: ``python -m starloom.llm JOB --corpus-dir FOLDER``."""

from starloom.cli import main
from starloom.llm.decontamination import contamination_report
from starloom.llm.fixity import audit_archives
from starloom.llm.near_duplicates import duplicate_report
from starloom.llm.personal_data import personal_data_report
from starloom.llm.quality_model import quality_report
from starloom.llm.quality_rules import rule_verdicts
from starloom.llm.secret_scan import secret_report
from starloom.llm.sentence_pieces import encoded_documents
from starloom.llm.token_counts import token_report
from starloom.llm.toxicity import toxicity_report

JOBS = (
    *(
        rule_verdicts,
        quality_report,
        toxicity_report,
        duplicate_report,
        contamination_report,
    ),
    *(
        secret_report,
        personal_data_report,
        token_report,
        encoded_documents,
        audit_archives,
    ),
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
