from tickframe.cli import find_jobs, main
from tickframe.llm import jobs

main(jobs=find_jobs(jobs))
