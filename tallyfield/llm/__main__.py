from tallyfield.cli import jobs_of, main

main(offered=jobs_of("llm"))
