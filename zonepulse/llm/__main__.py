from zonepulse.llm.cli import main

main()
