from stopclock.llm.cli import main

main()
