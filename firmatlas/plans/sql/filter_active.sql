SELECT * FROM establishments WHERE situacao_cadastral = '02'
