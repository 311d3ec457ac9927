from tickloom.llm.cli import main

main()
